-- The ten newest stored orders, ties by order id descending, null times last.
SELECT order_id, customer_id, product_name, product_category, unit_price, quantity, total_price, order_timestamp,
       CAST(row_number() OVER (ORDER BY order_timestamp DESC NULLS LAST, order_id DESC) AS INTEGER) AS rank
FROM order_store
ORDER BY order_timestamp DESC NULLS LAST, order_id DESC
LIMIT 10
