-- Source-3 locations keyed by the 1-based rank of their first row (ids with gaps), DuckDB dialect.
WITH ranked AS (SELECT row_number() OVER (ORDER BY row_ord) AS rid, location FROM listings_s3)
SELECT CAST(min(rid) AS BIGINT) AS locationid, location FROM ranked GROUP BY location
