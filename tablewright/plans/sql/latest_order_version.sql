-- The row with the greatest event_time per order line.
SELECT * FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1
