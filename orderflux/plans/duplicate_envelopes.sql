-- Record keys held more than once, with the number of copies.
SELECT topic, "partition", "offset", count(*) AS copies
FROM order_messages
GROUP BY 1, 2, 3
HAVING count(*) >= 2
