-- Orders and units per unit-price band.
SELECT CASE WHEN unit_price BETWEEN 50.00 AND 99.99 THEN '050-099'
            WHEN unit_price BETWEEN 100.00 AND 199.99 THEN '100-199'
            WHEN unit_price BETWEEN 200.00 AND 499.99 THEN '200-499'
            WHEN unit_price BETWEEN 500.00 AND 999.99 THEN '500-999'
            ELSE 'outside' END AS band,
       count(*) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
FROM order_store
WHERE unit_price IS NOT NULL
GROUP BY 1
