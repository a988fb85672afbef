-- Per stored order: its number in the customer's sequence and the spend so far.
SELECT order_id, customer_id, order_timestamp,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       CAST(sum(total_price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS running_spent
FROM order_store
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL AND total_price IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
