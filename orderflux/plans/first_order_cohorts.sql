-- Weekly cohorts by first order and how many of each ordered in each later week.
WITH rows AS (
  SELECT customer_id, CAST(date_trunc('week', order_timestamp) AS DATE) AS week
  FROM order_store
  WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
firsts AS (SELECT customer_id, min(week) AS cohort_week FROM rows GROUP BY customer_id),
active AS (SELECT DISTINCT r.customer_id, f.cohort_week, r.week FROM rows r JOIN firsts f USING (customer_id))
SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INTEGER) AS week_offset, count(*) AS customers
FROM active
GROUP BY 1, 2
