-- Per topic partition: retained records, offset and time span, and empty payloads.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", (value IS NULL OR octet_length(value) = 0) AS empty
  FROM order_messages)
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time, CAST(sum(CAST(empty AS INTEGER)) AS BIGINT) AS empty_values
FROM recs
GROUP BY 1, 2
