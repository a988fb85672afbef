-- Orders, units and revenue per order date and category.
SELECT CAST(order_timestamp AS DATE) AS order_date, product_category,
       count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM order_store
WHERE order_timestamp IS NOT NULL AND product_category IS NOT NULL
GROUP BY 1, 2
