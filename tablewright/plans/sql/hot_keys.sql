-- Customer keys with count >= max(1000, 50 x median count), top 100.
WITH c AS (SELECT customer_id, count(*) AS rows FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id),
     m AS (SELECT CAST(median(rows) AS DOUBLE) AS median_count FROM c)
SELECT customer_id, rows, median_count FROM c, m
WHERE rows >= greatest(1000, 50 * median_count)
ORDER BY rows DESC, customer_id LIMIT 100
