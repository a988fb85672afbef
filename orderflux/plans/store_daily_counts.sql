-- Per order date (null for null times): orders, distinct customers and value.
SELECT CAST(order_timestamp AS DATE) AS order_date,
       count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS value
FROM order_store
GROUP BY 1
