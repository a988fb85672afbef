-- How often each product name is stored with each category, and that pair's share of the name.
WITH pairs AS (
  SELECT product_name, product_category, count(*) AS orders FROM order_store
  WHERE product_name IS NOT NULL AND product_category IS NOT NULL
  GROUP BY 1, 2)
SELECT product_name, product_category, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY product_name) AS share_of_name
FROM pairs
