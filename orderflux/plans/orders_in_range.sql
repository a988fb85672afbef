-- Stored orders placed in [2025-02-01T00:00:00, 2025-02-08T00:00:00).
SELECT order_id, customer_id, product_name, product_category, unit_price, quantity, total_price, order_timestamp
FROM order_store
WHERE order_timestamp >= TIMESTAMP '2025-02-01 00:00:00' AND order_timestamp < TIMESTAMP '2025-02-08 00:00:00'
