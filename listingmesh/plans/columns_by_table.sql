-- Columns of each public table in ordinal order (DuckDB dialect).
WITH c AS (SELECT table_catalog, table_name, column_name, min(ordinal_position) AS pos
           FROM column_catalog WHERE table_schema = 'public' GROUP BY ALL)
SELECT table_catalog, table_name, list(column_name ORDER BY pos) AS columns FROM c GROUP BY table_catalog, table_name
