-- Deleted rows take the best active name, else the best deleted name, else the greatest active name.
WITH r AS (SELECT brand_code, brand_name, state, TRY_CAST(brand_rank AS BIGINT) AS rk FROM product_master WHERE brand_code IS NOT NULL),
     by_ AS (SELECT brand_code, brand_name FROM r WHERE state = 'Y' AND brand_name IS NOT NULL AND rk IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY brand_code ORDER BY rk DESC, brand_name DESC) = 1),
     bd AS (SELECT brand_code, brand_name FROM r WHERE state = 'D' AND brand_name IS NOT NULL AND rk IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY brand_code ORDER BY rk DESC, brand_name DESC) = 1),
     my AS (SELECT brand_code, max(brand_name) AS brand_name FROM r WHERE state = 'Y' GROUP BY brand_code)
SELECT p.product_key, p.brand_code,
       CASE WHEN p.state = 'D' AND p.brand_code IS NOT NULL
            THEN coalesce(by_.brand_name, bd.brand_name, my.brand_name, p.brand_name) ELSE p.brand_name END AS brand_name
FROM product_master p
LEFT JOIN by_ ON p.brand_code = by_.brand_code
LEFT JOIN bd ON p.brand_code = bd.brand_code
LEFT JOIN my ON p.brand_code = my.brand_code
