-- Stored rows that break a contract rule, with the sorted names of the failed columns.
WITH names AS (SELECT DISTINCT product_name FROM product_catalog),
     cats AS (SELECT DISTINCT product_category FROM product_catalog),
     checked AS (
       SELECT s.order_id,
              list_filter([
                CASE WHEN NOT coalesce(s.customer_id BETWEEN 50000 AND 99999, false) THEN 'customer_id' END,
                CASE WHEN NOT coalesce(regexp_full_match(s.order_id, 'ORDER-[0-9]{6,}'), false) THEN 'order_id' END,
                CASE WHEN s.order_timestamp IS NULL THEN 'order_timestamp' END,
                CASE WHEN c.product_category IS NULL THEN 'product_category' END,
                CASE WHEN n.product_name IS NULL THEN 'product_name' END,
                CASE WHEN NOT coalesce(s.quantity BETWEEN 1 AND 5, false) THEN 'quantity' END,
                CASE WHEN NOT coalesce(s.total_price = s.unit_price * s.quantity, false) THEN 'total_price' END,
                CASE WHEN NOT coalesce(s.unit_price BETWEEN 50.00 AND 999.99, false) THEN 'unit_price' END
              ], lambda x: x IS NOT NULL) AS violations
       FROM order_store s
       LEFT JOIN names n ON s.product_name = n.product_name
       LEFT JOIN cats c ON s.product_category = c.product_category)
SELECT order_id, violations FROM checked WHERE len(violations) > 0
