-- Listings and kept listings per (city, source) after matching-key dedup (DuckDB dialect).
WITH g AS ({global_listings}),
kept AS (SELECT source, source_key FROM ({dedup_listings_window}))
SELECT city, source, CAST(count(*) AS BIGINT) AS n_listings,
       CAST(count(kept.source_key) AS BIGINT) AS n_kept
FROM g LEFT JOIN kept USING (source, source_key)
GROUP BY city, source
