-- Customers of each first-purchase month with an order some months later, and what they spent.
WITH done AS (
  SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount
  FROM shop_orders WHERE user_id IS NOT NULL AND lower(status) = 'completed'),
first AS (SELECT user_id, min(month) AS cohort_month FROM done GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS customers, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM done JOIN first USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_after
