-- uses: fact_sales
-- Of the customers who first bought in a month, how many buy in each later month.
WITH bought AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM bought GROUP BY customer_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
  count(*) AS customers, count(*) / cohort_size AS retention
FROM bought JOIN cohorts USING (customer_key) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
