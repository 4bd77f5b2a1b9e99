-- Cumulative spend per customer by event time, order, line.
SELECT customer_id, order_id, line_no, event_time,
       CAST(sum(total_amount) OVER (PARTITION BY customer_id ORDER BY event_time, order_id, line_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1) WHERE customer_id IS NOT NULL
