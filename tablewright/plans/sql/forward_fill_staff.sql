-- Own staff id, else the store's last non-NULL one before the line.
SELECT store_id, order_id, line_no, event_time,
       last_value(staff_id IGNORE NULLS) OVER (PARTITION BY store_id ORDER BY event_time, order_id, line_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS staff_id
FROM (SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1)
