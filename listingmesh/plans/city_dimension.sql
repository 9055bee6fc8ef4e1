-- Source-2 cities keyed 1..K by first appearance (NULL is a value), DuckDB dialect.
SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS city_id, city
FROM listings_s2 GROUP BY city
