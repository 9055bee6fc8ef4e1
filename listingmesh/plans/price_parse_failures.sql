-- Unreadable source-3 price texts with their row counts (DuckDB dialect).
SELECT price_text, CAST(count(*) AS BIGINT) AS n_rows FROM ({standardise_text_prices})
WHERE price_invalid GROUP BY price_text
