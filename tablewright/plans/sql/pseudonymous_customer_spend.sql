-- Spend per customer under the SHA-256 of the id's text.
SELECT sha256(CAST(customer_id AS VARCHAR)) AS customer_token, count(*) AS lines,
       count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS spend
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)
WHERE customer_id IS NOT NULL AND (order_status IS NULL OR upper(trim(order_status, ' ')) <> 'CANCELLED')
GROUP BY customer_id
