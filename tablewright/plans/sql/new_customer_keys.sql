-- Customers no snapshot has carried.
SELECT customer_id, market FROM customer_master
WHERE customer_id NOT IN (SELECT customer_id FROM dim_snapshots WHERE customer_id IS NOT NULL)
