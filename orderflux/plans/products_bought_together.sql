-- For each product, the five other products that most of its customers also ordered.
WITH bought AS (
  SELECT DISTINCT customer_id, product_name FROM order_store WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
shared AS (
  SELECT a.product_name, b.product_name AS other_product, count(*) AS shared_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_name <> b.product_name
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY shared_customers DESC, other_product) AS rank FROM shared)
SELECT product_name, rank, other_product, shared_customers FROM ranked WHERE rank <= 5
