-- Orders and their value per clock hour of order time.
SELECT date_trunc('hour', order_timestamp) AS hour, count(*) AS orders, CAST(sum(total_price) AS DECIMAL(20,2)) AS value
FROM order_store
WHERE order_timestamp IS NOT NULL
GROUP BY 1
