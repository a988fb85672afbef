-- Per customer: orders, total spent, first and last order time.
SELECT customer_id, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(20,2)) AS spent,
       min(order_timestamp) AS first_order, max(order_timestamp) AS last_order
FROM order_store
WHERE customer_id IS NOT NULL
GROUP BY customer_id
