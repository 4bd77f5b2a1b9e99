-- No-break spaces to spaces, then ends trimmed, in every text column.
SELECT customer_id,
       trim(replace(customer_name, chr(160), ' '), ' ') AS customer_name,
       trim(replace(email, chr(160), ' '), ' ') AS email,
       trim(replace(ssn, chr(160), ' '), ' ') AS ssn,
       trim(replace(phone, chr(160), ' '), ' ') AS phone,
       dob,
       trim(replace(address, chr(160), ' '), ' ') AS address,
       trim(replace(billing_address, chr(160), ' '), ' ') AS billing_address,
       trim(replace(segment, chr(160), ' '), ' ') AS segment,
       trim(replace(country, chr(160), ' '), ' ') AS country,
       age,
       trim(replace(gender, chr(160), ' '), ' ') AS gender,
       trim(replace(age_group, chr(160), ' '), ' ') AS age_group,
       trim(replace(market, chr(160), ' '), ' ') AS market,
       monthly_income, savings,
       trim(replace(tags, chr(160), ' '), ' ') AS tags,
       updated_at
FROM customer_master
