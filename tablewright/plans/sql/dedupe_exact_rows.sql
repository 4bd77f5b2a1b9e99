-- Distinct rows of the feed.
SELECT DISTINCT * FROM order_feed
