-- Rows by worst flag under the orders rules.
WITH f AS (
  SELECT *,
         count(*) OVER (PARTITION BY order_id, line_no, event_time) AS dup_n
  FROM order_feed),
r AS (
  SELECT ingested_at,
    list_filter([
      CASE WHEN total_amount < -100000 OR total_amount > 100000 THEN 'amount_in_range' END,
      CASE WHEN event_time > TIMESTAMPTZ '2026-10-01 00:00:00+00' THEN 'event_not_in_future' END,
      CASE WHEN line_no IS NULL THEN 'line_no_is_not_null' END,
      CASE WHEN market IS NULL THEN 'market_is_not_null' END,
      CASE WHEN order_date IS NULL THEN 'order_date_is_not_null' END,
      CASE WHEN order_id IS NULL THEN 'order_id_is_not_null' END,
      CASE WHEN order_id IS NOT NULL AND line_no IS NOT NULL AND event_time IS NOT NULL AND dup_n > 1 THEN 'order_line_unique' END,
      CASE WHEN NOT coalesce(shipped_date IS NULL OR shipped_date >= order_date, true) THEN 'ship_after_order' END
    ], lambda x: x IS NOT NULL) AS errs,
    list_filter([
      CASE WHEN coalesce(order_status <> 'RETURNED', false) AND quantity <= 0 THEN 'quantity_positive' END,
      CASE WHEN order_status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED') THEN 'status_known' END
    ], lambda x: x IS NOT NULL) AS warns
  FROM f)
SELECT count(*) FILTER (WHERE len(errs) > 0) AS error_rows,
       count(*) FILTER (WHERE len(errs) = 0 AND len(warns) > 0) AS warning_rows,
       count(*) FILTER (WHERE len(errs) = 0 AND len(warns) = 0) AS clean_rows FROM r
