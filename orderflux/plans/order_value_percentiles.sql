-- Exact median and 90th percentile of order value per category (linear interpolation).
SELECT product_category, count(*) AS orders,
       quantile_cont(CAST(total_price AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(total_price AS DOUBLE), 0.9) AS p90
FROM order_store
WHERE product_category IS NOT NULL AND total_price IS NOT NULL
GROUP BY product_category
