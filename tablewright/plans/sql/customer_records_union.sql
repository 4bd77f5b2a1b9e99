-- Extract rows and change-feed rows stacked by column name.
SELECT *, 'extract' AS record_source FROM customer_master
UNION ALL BY NAME
SELECT customer_id, customer_name, city, country, change_time AS updated_at, source_system,
       'change_feed' AS record_source FROM profile_changes
