-- Other markets' rows as they are, plus SE's current lines.
SELECT * FROM order_feed WHERE market IS NULL OR market <> 'SE'
UNION ALL
SELECT * FROM order_feed WHERE market = 'SE'
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY event_time DESC) = 1
