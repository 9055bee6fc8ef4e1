-- Keep the highest record id per non-empty (name key, location key); DuckDB dialect.
WITH g AS ({global_listings}),
k AS (SELECT g.*, m.name_key AS nk, m.location_key AS lk, CASE g.source WHEN 'source_3' THEN 3 ELSE 2 END AS rnk
      FROM g JOIN ({listing_match_keys}) m USING (source, source_key)),
r AS (SELECT *, row_number() OVER (PARTITION BY nk, lk ORDER BY rnk DESC, source_key DESC) AS rn FROM k)
SELECT property_name, property_title, property_type, price, total_area, city, location, price_per_sqft,
       description, number_of_rooms, number_of_balconies, source, source_key
FROM r WHERE nk = '' OR lk = '' OR rn = 1
