-- Source-2 balcony text as boolean and bedroom text as a whole number (DuckDB dialect).
SELECT row_ord,
       CASE WHEN lower(trim(balcony)) IN ('yes','y','true','t','1') THEN true
            WHEN lower(trim(balcony)) IN ('no','n','false','f','0') THEN false END AS balcony,
       CAST(trunc(TRY_CAST(trim(bhk) AS DECIMAL(38,10))) AS INTEGER) AS bhk
FROM listings_s2
