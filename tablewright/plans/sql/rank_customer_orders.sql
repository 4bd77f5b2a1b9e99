-- Orders of each customer ranked by total, NULL totals last.
WITH o AS (SELECT order_id, max(customer_id) AS customer_id, CAST(sum(total_amount) AS DECIMAL(28,2)) AS order_total
           FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1) GROUP BY order_id HAVING max(customer_id) IS NOT NULL)
SELECT customer_id, order_id, order_total,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_total DESC NULLS LAST, order_id) AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY order_total DESC NULLS LAST) AS INTEGER) AS rnk,
       CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY order_total DESC NULLS LAST) AS INTEGER) AS dense_rnk
FROM o
