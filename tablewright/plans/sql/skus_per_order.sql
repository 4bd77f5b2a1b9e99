-- Sorted, comma-joined skus of each order's current lines.
SELECT order_id, count(*) AS lines, coalesce(string_agg(sku, ',' ORDER BY sku), '') AS skus
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1) GROUP BY order_id
