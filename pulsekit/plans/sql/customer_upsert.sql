WITH ok AS (
  SELECT * FROM customer_signups
  WHERE customer_id IS NOT NULL AND customer_id <> '' AND customer_name IS NOT NULL
    AND (age IS NULL OR age BETWEEN 1 AND 149)
    AND customer_id NOT IN (SELECT customer_id FROM customer_profiles)
), first AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at, signup_id) AS rn FROM ok
)
SELECT customer_id, customer_name, age, created_at FROM customer_profiles
UNION ALL
SELECT customer_id, customer_name, age, created_at FROM first WHERE rn = 1
