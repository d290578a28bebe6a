WITH bought AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
    FROM merged_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       count(*) AS active_customers, count(*) / cohort_customers AS retention
FROM bought JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
