-- Every raw balcony spelling per table, how it loads, and its row count (DuckDB dialect).
SELECT table_name, raw_value,
       CASE WHEN lower(trim(raw_value)) IN ('yes','y','true','t','1') THEN true
            WHEN lower(trim(raw_value)) IN ('no','n','false','f','0') THEN false END AS loads_as,
       CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT 'listings_s2' AS table_name, balcony AS raw_value FROM listings_s2
      UNION ALL SELECT 'listings_s3', balcony FROM listings_s3)
GROUP BY table_name, raw_value
