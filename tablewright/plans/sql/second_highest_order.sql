-- Lines holding their store's second-highest distinct amount.
WITH l AS (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1),
     v AS (SELECT store_id, total_amount, dense_rank() OVER (PARTITION BY store_id ORDER BY total_amount DESC) AS r
           FROM (SELECT DISTINCT store_id, total_amount FROM l WHERE total_amount IS NOT NULL))
SELECT l.store_id, l.order_id, l.line_no, l.total_amount
FROM l JOIN v ON l.store_id = v.store_id AND l.total_amount = v.total_amount AND v.r = 2
