-- Names, titles and locations over 255 characters (DuckDB dialect).
SELECT table_name, row_ord, column_name, CAST(length(v) AS INTEGER) AS length FROM (
    SELECT 'listings_s2' AS table_name, row_ord, 'property_name' AS column_name, property_name AS v FROM listings_s2
    UNION ALL SELECT 'listings_s2', row_ord, 'property_title', property_title FROM listings_s2
    UNION ALL SELECT 'listings_s2', row_ord, 'location', location FROM listings_s2
    UNION ALL SELECT 'listings_s3', row_ord, 'name', name FROM listings_s3
    UNION ALL SELECT 'listings_s3', row_ord, 'title', title FROM listings_s3
    UNION ALL SELECT 'listings_s3', row_ord, 'location', location FROM listings_s3
) WHERE length(v) > 255
