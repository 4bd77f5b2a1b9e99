-- Twenty customers with the highest spend on current, non-cancelled lines.
WITH s AS (SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS spend FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)
           WHERE customer_id IS NOT NULL AND (order_status IS NULL OR upper(trim(order_status, ' ')) <> 'CANCELLED')
           GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS position, customer_id, spend
FROM s ORDER BY spend DESC, customer_id LIMIT 20
