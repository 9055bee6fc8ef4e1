-- Rows in, candidate pairs, matched pairs, rows removed and rows out (DuckDB dialect).
WITH b AS (SELECT name_key, location_key, count(*) AS n FROM ({listing_match_keys}) GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS rows_in,
       CAST(sum(n * (n - 1) / 2) AS BIGINT) AS candidate_pairs,
       CAST(sum(CASE WHEN name_key <> '' AND location_key <> '' THEN n * (n - 1) / 2 ELSE 0 END) AS BIGINT) AS matched_pairs,
       CAST(sum(CASE WHEN name_key <> '' AND location_key <> '' THEN n - 1 ELSE 0 END) AS BIGINT) AS rows_removed,
       CAST(sum(n) - sum(CASE WHEN name_key <> '' AND location_key <> '' THEN n - 1 ELSE 0 END) AS BIGINT) AS rows_out
FROM b
