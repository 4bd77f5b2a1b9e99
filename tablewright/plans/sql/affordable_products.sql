-- Brute force over all buyer and current product pairs.
WITH b AS (SELECT customer_id, monthly_income, savings FROM customer_master
           WHERE monthly_income IS NOT NULL AND savings IS NOT NULL),
     p AS (SELECT sku, CAST(list_price AS DECIMAL(18,2)) AS cost FROM product_master WHERE state = 'Y'),
     ok AS (SELECT b.customer_id, p.sku, p.cost FROM b, p
            WHERE ROUND(CAST(0.2 AS DECIMAL(10,1)) * p.cost, 0) <= b.savings
              AND ROUND(CAST(0.8 AS DECIMAL(10,1)) * p.cost / 6, 0) <= CAST(0.2 AS DECIMAL(10,1)) * b.monthly_income)
SELECT customer_id, count(*) AS affordable,
       min(sku) FILTER (WHERE cost = (SELECT max(o2.cost) FROM ok o2 WHERE o2.customer_id = ok.customer_id)) AS top_sku
FROM ok GROUP BY customer_id
