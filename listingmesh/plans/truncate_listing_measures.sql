-- Price and area cut toward zero to whole numbers (DuckDB dialect).
SELECT source, source_key, CAST(trunc(price) AS BIGINT) AS price_whole, CAST(trunc(total_area) AS BIGINT) AS area_whole
FROM ({global_listings})
