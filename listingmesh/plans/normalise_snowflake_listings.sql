-- The source-2 properties fact with its four dimension keys, DuckDB dialect.
WITH cities AS ({city_dimension}),
types AS ({property_type_dimension}),
rooms AS ({room_config_dimension}),
locs AS (
    SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS location_id, location, city
    FROM listings_s2 GROUP BY location, city
),
base AS (
    SELECT *, CAST(row_number() OVER (ORDER BY row_ord) AS BIGINT) AS property_id,
           CAST(trunc(TRY_CAST(trim(bhk) AS DECIMAL(38,10))) AS INTEGER) AS bhk_int
    FROM listings_s2
)
SELECT b.property_id, b.property_name, b.property_title, b.price, b.total_area_sqft, b.price_per_sqft,
       t.property_type_id, l.location_id, r.room_config_id, c.city_id, b.location, b.description,
       CASE WHEN lower(trim(b.balcony)) IN ('yes','y','true','t','1') THEN true
            WHEN lower(trim(b.balcony)) IN ('no','n','false','f','0') THEN false END AS balcony
FROM base b
LEFT JOIN locs l ON b.location IS NOT DISTINCT FROM l.location AND b.city IS NOT DISTINCT FROM l.city
LEFT JOIN types t ON b.property_type IS NOT DISTINCT FROM t.property_type
LEFT JOIN rooms r ON b.total_rooms IS NOT DISTINCT FROM r.total_rooms AND b.bhk_int IS NOT DISTINCT FROM r.bhk
LEFT JOIN cities c ON b.city IS NOT DISTINCT FROM c.city
