-- Matching blocks held by two or more rows, with per-source counts (DuckDB dialect).
SELECT name_key, location_key, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (source = 'source_2') AS BIGINT) AS n_source_2,
       CAST(count(*) FILTER (source = 'source_3') AS BIGINT) AS n_source_3,
       CAST(count(*) * (count(*) - 1) / 2 AS BIGINT) AS n_pairs
FROM ({listing_match_keys}) GROUP BY name_key, location_key HAVING count(*) >= 2
