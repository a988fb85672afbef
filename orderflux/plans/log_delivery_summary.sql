-- Per topic partition in the producer's acknowledgements: confirmed sends and the offset range.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
recs AS (
  SELECT log_file, line_number,
         strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message
  FROM lines
  WHERE regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*')),
acks AS (
  SELECT regexp_extract(message, 'acked topic=(\S+) partition=(\d+) offset=(\d+)', 1) AS topic,
         CAST(regexp_extract(message, 'acked topic=(\S+) partition=(\d+) offset=(\d+)', 2) AS INTEGER) AS "partition",
         CAST(regexp_extract(message, 'acked topic=(\S+) partition=(\d+) offset=(\d+)', 3) AS BIGINT) AS "offset"
  FROM recs WHERE regexp_matches(message, 'acked topic=\S+ partition=\d+ offset=\d+'))
SELECT topic, "partition", count(*) AS acks, min("offset") AS first_offset, max("offset") AS last_offset
FROM acks
GROUP BY 1, 2
