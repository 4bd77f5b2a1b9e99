-- Rows and non-NULL personal values of customers whom the latest snapshot no longer has.
WITH d AS (SELECT DISTINCT customer_id FROM dim_snapshots WHERE customer_id IS NOT NULL AND customer_id NOT IN
           (SELECT customer_id FROM dim_snapshots WHERE customer_id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM dim_snapshots)))
SELECT 'customer_master' AS table_name, 'customer_name' AS column_name, count(*) AS customer_rows, count(customer_name) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'customer_master' AS table_name, 'email' AS column_name, count(*) AS customer_rows, count(email) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'customer_master' AS table_name, 'ssn' AS column_name, count(*) AS customer_rows, count(ssn) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'customer_master' AS table_name, 'phone' AS column_name, count(*) AS customer_rows, count(phone) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'customer_master' AS table_name, 'dob' AS column_name, count(*) AS customer_rows, count(dob) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'customer_master' AS table_name, 'address' AS column_name, count(*) AS customer_rows, count(address) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'customer_master' AS table_name, 'billing_address' AS column_name, count(*) AS customer_rows, count(billing_address) AS erased_values FROM customer_master WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'dim_snapshots' AS table_name, 'customer_name' AS column_name, count(*) AS customer_rows, count(customer_name) AS erased_values FROM dim_snapshots WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'dim_snapshots' AS table_name, 'city' AS column_name, count(*) AS customer_rows, count(city) AS erased_values FROM dim_snapshots WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'profile_changes' AS table_name, 'customer_name' AS column_name, count(*) AS customer_rows, count(customer_name) AS erased_values FROM profile_changes WHERE customer_id IN (SELECT customer_id FROM d)
UNION ALL SELECT 'profile_changes' AS table_name, 'city' AS column_name, count(*) AS customer_rows, count(city) AS erased_values FROM profile_changes WHERE customer_id IN (SELECT customer_id FROM d)
