-- Current lines with their customer's attributes; unknown customers keep NULLs.
SELECT l.order_id, l.line_no, l.customer_id, c.segment, c.country, c.market AS customer_market
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1) l LEFT JOIN customer_master c ON l.customer_id = c.customer_id
