-- Each product row with its brand code's best-ranked candidate name.
WITH c AS (SELECT brand_code, brand_name, TRY_CAST(brand_rank AS BIGINT) AS r FROM product_master
           WHERE brand_code IS NOT NULL AND brand_code <> '' AND brand_name IS NOT NULL AND brand_name <> ''
             AND brand_rank IS NOT NULL AND brand_rank <> '' AND TRY_CAST(brand_rank AS BIGINT) IS NOT NULL),
     b AS (SELECT brand_code, brand_name FROM c
           QUALIFY row_number() OVER (PARTITION BY brand_code ORDER BY r DESC, brand_name DESC) = 1)
SELECT p.product_key, p.brand_code, coalesce(b.brand_name, p.brand_name) AS brand_name
FROM product_master p LEFT JOIN b ON p.brand_code = b.brand_code
