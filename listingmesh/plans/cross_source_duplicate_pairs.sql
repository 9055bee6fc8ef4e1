-- Source-2 and source-3 rows with equal non-empty matching keys (DuckDB dialect).
WITH k AS ({listing_match_keys})
SELECT a.source_key AS key_source_2, b.source_key AS key_source_3, a.name_key, a.location_key
FROM k a JOIN k b ON a.name_key = b.name_key AND a.location_key = b.location_key
WHERE a.source = 'source_2' AND b.source = 'source_3' AND a.name_key <> '' AND a.location_key <> ''
