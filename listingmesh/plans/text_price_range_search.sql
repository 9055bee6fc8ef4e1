-- Source-3 rows with their price read as a number, unreadable as 0 (no bounds given; DuckDB).
SELECT row_ord, price_text, CAST(coalesce(price, 0) AS DECIMAL(24,4)) AS price_value FROM ({standardise_text_prices})
