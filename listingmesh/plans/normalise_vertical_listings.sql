-- Source-3 fragments joined back on propertyid; location keyed by its first row's id (DuckDB).
WITH base AS (SELECT *, CAST(row_number() OVER (ORDER BY row_ord) AS BIGINT) AS propertyid FROM listings_s3),
loc AS (SELECT min(propertyid) AS locationid, location FROM base GROUP BY location)
SELECT b.propertyid, b.name, b.title, b.description, l.locationid, b.location, b.total_area,
       b.propertyid AS priceid, b.price, b.price_per_sqft, b.propertyid AS featureid, b.baths, b.balcony
FROM base b JOIN loc l ON b.location IS NOT DISTINCT FROM l.location
