-- Distinct location keys of both sources and where they occur (DuckDB dialect).
WITH l AS (
    SELECT 'source_2' AS source, location FROM listings_s2 UNION ALL SELECT 'source_3', location FROM listings_s3
),
k AS (SELECT source, lower(regexp_replace(location, '^[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS location_key
      FROM l WHERE location IS NOT NULL)
SELECT location_key, bool_or(source = 'source_2') AS in_source_2, bool_or(source = 'source_3') AS in_source_3,
       CAST(count(*) AS BIGINT) AS n_rows
FROM k WHERE location_key <> '' GROUP BY location_key
