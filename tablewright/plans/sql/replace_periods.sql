-- Rows landed before July 2026 whose market-month has no later row, plus all later rows.
WITH t AS (SELECT * FROM order_feed WHERE ingested_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
     s AS (SELECT * FROM order_feed WHERE ingested_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
     p AS (SELECT DISTINCT market, strftime(timezone('UTC', event_time), '%Y%m') AS ym FROM s)
SELECT * FROM t WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.market = t.market AND p.ym = strftime(timezone('UTC', t.event_time), '%Y%m'))
UNION ALL SELECT * FROM s
