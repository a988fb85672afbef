-- The ten product names with most units, ties by name in binary order.
WITH units AS (
  SELECT product_name, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS orders
  FROM order_store
  WHERE product_name IS NOT NULL AND quantity IS NOT NULL
  GROUP BY product_name)
SELECT product_name, units, orders, CAST(row_number() OVER (ORDER BY units DESC, product_name) AS INTEGER) AS rank
FROM units
ORDER BY units DESC, product_name
LIMIT 10
