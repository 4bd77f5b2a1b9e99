-- Mean amount from each line to its store's last line.
SELECT store_id, order_id, line_no,
       CAST(sum(total_amount) OVER w AS DOUBLE) / nullif(count(total_amount) OVER w, 0) AS remaining_avg
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)
WINDOW w AS (PARTITION BY store_id ORDER BY event_time, order_id, line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
