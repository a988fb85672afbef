-- Per month of first order: new customers, those who ordered again within 30 days, and the rate.
WITH rows AS (
  SELECT order_id, customer_id, order_timestamp FROM order_store
  WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
firsts AS (
  SELECT customer_id, arg_min(order_id, (order_timestamp, order_id)) AS first_id, min(order_timestamp) AS first_ts
  FROM rows GROUP BY customer_id),
per AS (
  SELECT f.customer_id, f.first_ts,
         max(CASE WHEN (r.order_timestamp > f.first_ts OR (r.order_timestamp = f.first_ts AND r.order_id <> f.first_id))
                   AND r.order_timestamp <= f.first_ts + INTERVAL 30 DAY THEN 1 ELSE 0 END) AS returned
  FROM firsts f JOIN rows r USING (customer_id)
  GROUP BY f.customer_id, f.first_ts)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS month, count(*) AS new_customers,
       CAST(sum(returned) AS BIGINT) AS returned, CAST(sum(returned) AS DOUBLE) / count(*) AS rate
FROM per
GROUP BY 1
