-- The twenty customers who spent most, ties by smaller customer id.
WITH spent AS (
  SELECT customer_id, CAST(sum(total_price) AS DECIMAL(20,2)) AS spent, count(*) AS orders
  FROM order_store
  WHERE customer_id IS NOT NULL AND total_price IS NOT NULL
  GROUP BY customer_id)
SELECT customer_id, spent, orders, CAST(row_number() OVER (ORDER BY spent DESC, customer_id) AS INTEGER) AS rank
FROM spent
ORDER BY spent DESC, customer_id
LIMIT 20
