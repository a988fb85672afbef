-- Orders more than three sample deviations from their category's mean value.
WITH rows AS (
  SELECT order_id, product_category, total_price FROM order_store
  WHERE product_category IS NOT NULL AND total_price IS NOT NULL),
stats AS (
  SELECT product_category, avg(CAST(total_price AS DOUBLE)) AS mean, stddev_samp(CAST(total_price AS DOUBLE)) AS sd, count(*) AS n
  FROM rows GROUP BY 1)
SELECT r.order_id, r.product_category, r.total_price, (CAST(r.total_price AS DOUBLE) - s.mean) / s.sd AS z
FROM rows r JOIN stats s USING (product_category)
WHERE s.n >= 2 AND s.sd > 0 AND abs((CAST(r.total_price AS DOUBLE) - s.mean) / s.sd) > 3
