-- Orders by ISO weekday (1 = Monday) and hour of the stored order time.
SELECT CAST(isodow(order_timestamp) AS INTEGER) AS weekday, CAST(hour(order_timestamp) AS INTEGER) AS hour, count(*) AS orders
FROM order_store
WHERE order_timestamp IS NOT NULL
GROUP BY 1, 2
