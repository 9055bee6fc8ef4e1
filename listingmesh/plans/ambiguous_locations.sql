-- Location names under two or more city values, NULL city counting (DuckDB dialect).
WITH pc AS (SELECT location, city, count(*) AS n FROM listings_s2 WHERE location IS NOT NULL GROUP BY ALL)
SELECT location, CAST(count(*) AS BIGINT) AS n_cities, CAST(sum(n) * (count(*) - 1) AS BIGINT) AS extra_fact_rows
FROM pc GROUP BY location HAVING count(*) >= 2
