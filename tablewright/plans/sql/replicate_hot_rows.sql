-- Customer rows once per salt of their key (salt 0 only for keys that are not hot).
WITH c AS (SELECT customer_id, count(*) AS rows FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id),
     m AS (SELECT CAST(median(rows) AS DOUBLE) AS median_count FROM c),
     h AS (SELECT customer_id, CAST(least(greatest(ceil(rows / 200000), 1), 256) AS INTEGER) AS salts FROM c, m
           WHERE rows >= greatest(1000, 50 * median_count) ORDER BY rows DESC, customer_id LIMIT 100)
SELECT cm.customer_id, CAST(s.salt AS INTEGER) AS salt, cm.customer_name, cm.segment
FROM customer_master cm LEFT JOIN h ON cm.customer_id = h.customer_id,
     LATERAL (SELECT unnest(range(0, coalesce(h.salts, 1))) AS salt) s
