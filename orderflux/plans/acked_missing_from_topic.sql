-- Acknowledged positions with no record in the retained topic data, with the first ack time.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
recs AS (
  SELECT log_file, line_number,
         strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message
  FROM lines
  WHERE regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*')),
acks AS (
  SELECT logged_at,
         regexp_extract(message, 'acked topic=(\S+) partition=(\d+) offset=(\d+)', 1) AS topic,
         CAST(regexp_extract(message, 'acked topic=(\S+) partition=(\d+) offset=(\d+)', 2) AS INTEGER) AS "partition",
         CAST(regexp_extract(message, 'acked topic=(\S+) partition=(\d+) offset=(\d+)', 3) AS BIGINT) AS "offset"
  FROM recs WHERE regexp_matches(message, 'acked topic=\S+ partition=\d+ offset=\d+'))
SELECT a.topic, a."partition", a."offset", min(a.logged_at) AS acked_at
FROM acks a
WHERE NOT EXISTS (SELECT 1 FROM order_messages m WHERE m.topic = a.topic AND m."partition" = a."partition" AND m."offset" = a."offset")
GROUP BY 1, 2, 3
