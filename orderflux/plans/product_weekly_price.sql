-- Per product name and week (from Monday): orders, price range and mean unit price.
SELECT product_name, CAST(date_trunc('week', order_timestamp) AS DATE) AS week, count(*) AS orders,
       min(unit_price) AS min_price, max(unit_price) AS max_price, avg(CAST(unit_price AS DOUBLE)) AS avg_price
FROM order_store
WHERE product_name IS NOT NULL AND unit_price IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY 1, 2
