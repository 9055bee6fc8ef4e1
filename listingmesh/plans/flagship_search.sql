-- The sample search (name contains 'green', price 1,000,000..40,000,000, rooms >= 2, balcony,
-- at most 100 lowest keys per source, duplicates hidden, measures truncated), DuckDB dialect.
WITH g AS ({global_listings}),
raw2 AS (
    SELECT row_ord FROM listings_s2
    WHERE coalesce(property_name, '') ILIKE '%green%' ESCAPE '\'
      AND coalesce(price, 0) BETWEEN 1000000 AND 40000000
      AND coalesce(total_rooms, 0) >= 2
      AND lower(trim(balcony)) IN ('yes','y','true','t','1')
    ORDER BY row_ord LIMIT 100
),
raw3 AS (
    SELECT source_key AS row_ord FROM g
    WHERE source = 'source_3'
      AND source_key IN (SELECT row_ord FROM listings_s3 WHERE coalesce(name, '') ILIKE '%green%' ESCAPE '\'
                         AND coalesce(baths, 0) >= 2 AND lower(trim(balcony)) IN ('yes','y','true','t','1'))
      AND price BETWEEN 1000000 AND 40000000
    ORDER BY source_key LIMIT 100
),
hits AS (
    SELECT g.* FROM g JOIN raw2 ON g.source = 'source_2' AND g.source_key = raw2.row_ord
    UNION ALL
    SELECT g.* FROM g JOIN raw3 ON g.source = 'source_3' AND g.source_key = raw3.row_ord
),
keyed AS (
    SELECT *,
        lower(regexp_replace(property_name, '^[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS nk,
        lower(regexp_replace(location, '^[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS lk,
        CASE source WHEN 'source_3' THEN 3 ELSE 2 END AS rnk
    FROM hits
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY nk, lk ORDER BY rnk DESC, source_key DESC) AS rn FROM keyed
),
kept AS (
    SELECT * FROM ranked WHERE nk = '' OR lk = '' OR rn = 1
)
SELECT property_name, property_title, property_type,
       CAST(trunc(price) AS BIGINT) AS price, CAST(trunc(total_area) AS BIGINT) AS total_area,
       city, location, price_per_sqft, description, number_of_rooms, number_of_balconies, source, source_key
FROM kept
