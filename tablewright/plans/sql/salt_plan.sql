-- Salts per hot key: ceil(rows / 200000) clamped to [1, 256].
WITH c AS (SELECT customer_id, count(*) AS rows FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id),
     m AS (SELECT CAST(median(rows) AS DOUBLE) AS median_count FROM c),
     h AS (SELECT customer_id, rows, median_count FROM c, m WHERE rows >= greatest(1000, 50 * median_count)
           ORDER BY rows DESC, customer_id LIMIT 100)
SELECT customer_id, rows, CAST(least(greatest(ceil(rows / 200000), 1), 256) AS INTEGER) AS salts FROM h
