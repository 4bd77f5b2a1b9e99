-- Customers whose MD5 bucket is below 30% of 2^32, the 1,000 smallest buckets.
WITH b AS (SELECT *, CAST(('0x' || substr(md5(CAST(customer_id AS VARCHAR)), 1, 8)) AS UBIGINT) AS bucket FROM customer_master)
SELECT * EXCLUDE (bucket) FROM b WHERE bucket < CAST(0.3 * 4294967296 AS UBIGINT)
ORDER BY bucket, customer_id LIMIT 1000
