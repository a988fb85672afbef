-- Per topic partition: payload sizes in bytes (null as 0) and records over 4 KiB.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", coalesce(octet_length(value), 0) AS bytes FROM order_messages)
SELECT topic, "partition", count(*) AS records, CAST(min(bytes) AS INTEGER) AS min_bytes, CAST(max(bytes) AS INTEGER) AS max_bytes,
       avg(bytes) AS avg_bytes, CAST(sum(CASE WHEN bytes > 4096 THEN 1 ELSE 0 END) AS BIGINT) AS over_4k
FROM recs
GROUP BY 1, 2
