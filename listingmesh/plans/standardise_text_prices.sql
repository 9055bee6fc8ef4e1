-- Source-3 price text read as a number with crore / lakh / thousand units (DuckDB dialect).
WITH p AS (
    SELECT row_ord, price,
        CASE WHEN strpos(price, 'Cr') > 0 THEN trim(substring(price, 1, strpos(price, 'Cr') - 1), '₹ ')
             WHEN strpos(price, 'L') > 0 THEN trim(substring(price, 1, strpos(price, 'L') - 1), '₹ ')
             WHEN strpos(price, 'k') > 0 THEN trim(substring(price, 1, strpos(price, 'k') - 1), '₹ ')
             ELSE regexp_replace(price, '[^0-9.]', '', 'g') END AS num_text,
        CASE WHEN strpos(price, 'Cr') > 0 THEN 10000000 WHEN strpos(price, 'L') > 0 THEN 100000
             WHEN strpos(price, 'k') > 0 THEN 1000 ELSE 1 END AS factor
    FROM listings_s3
),
v AS (
    SELECT row_ord, price AS price_text,
           CASE WHEN regexp_full_match(num_text, '([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN TRY_CAST(TRY_CAST(num_text AS DECIMAL(30,8)) * factor AS DECIMAL(24,4)) END AS price
    FROM p
)
SELECT row_ord, price_text, price, (price_text IS NOT NULL AND price IS NULL) AS price_invalid FROM v
