-- All listings of both sources in the shared schema (DuckDB dialect), used to test the Spark view.
WITH s2 AS (
    SELECT
        coalesce(property_name, 'Unknown') AS property_name,
        property_title,
        coalesce(property_type, 'Not Specified') AS property_type,
        CAST(coalesce(price, 0) AS DECIMAL(24,4)) AS price,
        CAST(coalesce(total_area_sqft, 0) AS DECIMAL(20,4)) AS total_area,
        coalesce(city, 'Unknown') AS city,
        coalesce(location, 'Unknown') AS location,
        CAST(coalesce(price_per_sqft, 0) AS DECIMAL(20,4)) AS price_per_sqft,
        coalesce(description, 'No description available') AS description,
        CAST(coalesce(total_rooms, 0) AS INTEGER) AS number_of_rooms,
        coalesce(CASE WHEN lower(trim(balcony)) IN ('yes','y','true','t','1') THEN true
                      WHEN lower(trim(balcony)) IN ('no','n','false','f','0') THEN false END, false) AS number_of_balconies,
        'source_2' AS source,
        CAST(row_ord AS BIGINT) AS source_key
    FROM listings_s2
),
s3_price AS (
    SELECT *,
        CASE WHEN strpos(price, 'Cr') > 0 THEN trim(substring(price, 1, strpos(price, 'Cr') - 1), '₹ ')
             WHEN strpos(price, 'L') > 0 THEN trim(substring(price, 1, strpos(price, 'L') - 1), '₹ ')
             WHEN strpos(price, 'k') > 0 THEN trim(substring(price, 1, strpos(price, 'k') - 1), '₹ ')
             ELSE regexp_replace(price, '[^0-9.]', '', 'g') END AS num_text,
        CASE WHEN strpos(price, 'Cr') > 0 THEN 10000000
             WHEN strpos(price, 'L') > 0 THEN 100000
             WHEN strpos(price, 'k') > 0 THEN 1000
             ELSE 1 END AS factor
    FROM listings_s3
),
s3 AS (
    SELECT
        coalesce(name, 'Unknown') AS property_name,
        coalesce(title, 'No title') AS property_title,
        'Not Specified' AS property_type,
        CAST(coalesce(CASE WHEN regexp_full_match(num_text, '([0-9]+\.?[0-9]*|\.[0-9]+)')
                           THEN TRY_CAST(TRY_CAST(num_text AS DECIMAL(30,8)) * factor AS DECIMAL(24,4)) END, 0) AS DECIMAL(24,4)) AS price,
        CAST(coalesce(total_area, 0) AS DECIMAL(20,4)) AS total_area,
        'Unknown' AS city,
        coalesce(location, 'Unknown') AS location,
        CAST(coalesce(price_per_sqft, 0) AS DECIMAL(20,4)) AS price_per_sqft,
        coalesce(description, 'No description available') AS description,
        CAST(coalesce(baths, 0) AS INTEGER) AS number_of_rooms,
        coalesce(CASE WHEN lower(trim(balcony)) IN ('yes','y','true','t','1') THEN true
                      WHEN lower(trim(balcony)) IN ('no','n','false','f','0') THEN false END, false) AS number_of_balconies,
        'source_3' AS source,
        CAST(row_ord AS BIGINT) AS source_key
    FROM s3_price
)
SELECT * FROM s2
UNION ALL
SELECT * FROM s3
