-- Per clock hour of logged time: publish, delivery and failure records.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
recs AS (
  SELECT log_file, line_number,
         strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message
  FROM lines
  WHERE regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*')),
kinds AS (
  SELECT date_trunc('hour', logged_at) AS hour,
         CASE WHEN regexp_matches(message, 'sent order no\. \d+ as ') THEN 1 ELSE 0 END AS p,
         CASE WHEN regexp_matches(message, 'acked topic=\S+ partition=\d+ offset=\d+') THEN 1 ELSE 0 END AS d,
         CASE WHEN contains(message, 'send failed') THEN 1 ELSE 0 END AS f
  FROM recs)
SELECT hour, CAST(sum(p) AS BIGINT) AS published, CAST(sum(d) AS BIGINT) AS delivered, CAST(sum(f) AS BIGINT) AS failed
FROM kinds
WHERE p + d + f > 0
GROUP BY 1
