-- Per stored order: the customer's previous order and the seconds since it.
WITH rows AS (
  SELECT order_id, customer_id, order_timestamp,
         lag(order_id) OVER w AS previous_order_id,
         lag(order_timestamp) OVER w AS previous_ts
  FROM order_store
  WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id))
SELECT order_id, customer_id, order_timestamp, previous_order_id,
       CAST(epoch(order_timestamp) - epoch(previous_ts) AS BIGINT) AS gap_seconds
FROM rows
