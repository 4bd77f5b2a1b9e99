-- The plain inner join of order lines and customers.
SELECT o.order_id, o.line_no, o.event_time, o.customer_id, c.customer_name, c.segment
FROM order_feed o JOIN customer_master c ON o.customer_id = c.customer_id
