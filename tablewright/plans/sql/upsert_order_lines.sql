-- Merging the late batch into the earlier current lines equals the current lines of all rows.
SELECT * FROM order_feed
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1
