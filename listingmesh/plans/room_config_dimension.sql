-- Source-2 (total_rooms, bhk as a whole number) pairs keyed by first appearance, DuckDB dialect.
WITH typed AS (
    SELECT row_ord, total_rooms,
           CAST(trunc(TRY_CAST(trim(bhk) AS DECIMAL(38,10))) AS INTEGER) AS bhk
    FROM listings_s2
)
SELECT CAST(row_number() OVER (ORDER BY min(row_ord)) AS BIGINT) AS room_config_id, total_rooms, bhk
FROM typed GROUP BY total_rooms, bhk
