-- Outlier-excluding bounds of the numeric customer columns.
WITH s AS (
  SELECT 'age' AS column_name, min(age)::DOUBLE AS lo, max(age)::DOUBLE AS hi, avg(age)::DOUBLE AS m, stddev_samp(age)::DOUBLE AS sd FROM customer_master
  UNION ALL SELECT 'monthly_income', min(monthly_income), max(monthly_income), avg(monthly_income), stddev_samp(monthly_income) FROM customer_master
  UNION ALL SELECT 'savings', min(savings), max(savings), avg(savings), stddev_samp(savings) FROM customer_master)
SELECT column_name, lo AS min_value, hi AS max_value, m AS mean, sd AS stddev,
       CAST(floor(CASE WHEN sd IS NULL THEN lo ELSE greatest(lo, m - 2.5 * sd) END) AS BIGINT) AS lower_bound,
       CAST(ceil(CASE WHEN sd IS NULL THEN hi ELSE least(hi, m + 2.5 * sd) END) AS BIGINT) AS upper_bound
FROM s
