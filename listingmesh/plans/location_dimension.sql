-- Source-2 locations keyed on (location, city) by first appearance, with the city's key (DuckDB).
WITH cities AS ({city_dimension}),
locs AS (
    SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS location_id, location, city
    FROM listings_s2 GROUP BY location, city
)
SELECT l.location_id, l.location, c.city_id
FROM locs l LEFT JOIN cities c ON l.city IS NOT DISTINCT FROM c.city
