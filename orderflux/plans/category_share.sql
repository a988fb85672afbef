-- Revenue per category and its share of all categories' revenue.
WITH rev AS (
  SELECT product_category, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
  FROM order_store
  WHERE product_category IS NOT NULL AND total_price IS NOT NULL
  GROUP BY product_category)
SELECT product_category, revenue, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM rev
