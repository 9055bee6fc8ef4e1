-- Gap-free ids 1..N of source-2 rows in row_ord order, DuckDB dialect.
SELECT row_ord, CAST(row_number() OVER (ORDER BY row_ord) AS BIGINT) AS listing_id FROM listings_s2
