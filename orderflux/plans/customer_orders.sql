-- Stored orders of customers 73001, 61000 and 88888.
SELECT order_id, customer_id, product_name, product_category, unit_price, quantity, total_price, order_timestamp
FROM order_store
WHERE customer_id IN (73001, 61000, 88888)
