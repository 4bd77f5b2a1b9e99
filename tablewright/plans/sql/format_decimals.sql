-- unit_price as two-decimal text, rounded half up from its shortest decimal form.
SELECT order_id, line_no, event_time,
       CAST(CAST(ROUND(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR) AS unit_price,
       total_amount
FROM order_feed
