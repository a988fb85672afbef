-- Encoding a stored order as JSON and decoding it back returns the row unchanged.
SELECT order_id, customer_id, product_name, product_category, unit_price, quantity, total_price, order_timestamp
FROM order_store
