-- Names and countries from each customer's latest change; change-only customers added.
WITH c AS (SELECT * FROM profile_changes
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_time DESC, change_id DESC) = 1)
SELECT coalesce(m.customer_id, c.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NOT NULL THEN c.customer_name ELSE m.customer_name END AS customer_name,
       m.email, m.ssn, m.phone, m.dob, m.address, m.billing_address, m.segment,
       CASE WHEN c.customer_id IS NOT NULL THEN c.country ELSE m.country END AS country,
       m.age, m.gender, m.age_group, m.market, m.monthly_income, m.savings, m.tags,
       CASE WHEN c.customer_id IS NOT NULL THEN c.change_time ELSE m.updated_at END AS updated_at
FROM customer_master m FULL OUTER JOIN c ON m.customer_id = c.customer_id
