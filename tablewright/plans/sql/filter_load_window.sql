-- Delta window as of 2026-07-01: June 2026 in UTC.
SELECT * FROM order_feed
WHERE event_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
