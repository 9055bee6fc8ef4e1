-- Lower-cased, stripped name and location keys of every listing (DuckDB dialect).
WITH g AS ({global_listings})
SELECT source, source_key, property_name, location,
       lower(regexp_replace(property_name, '^[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS name_key,
       lower(regexp_replace(location, '^[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+|[\s\v\x{85}\x{1c}-\x{1f}\p{Z}]+$', '', 'g')) AS location_key
FROM g
