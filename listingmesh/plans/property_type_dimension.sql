-- Source-2 property types keyed 1..K by first appearance (NULL is a value), DuckDB dialect.
SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS property_type_id, property_type
FROM listings_s2 GROUP BY property_type
