-- Published ids that two or more producer runs used.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
recs AS (
  SELECT log_file, line_number,
         strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message
  FROM lines
  WHERE regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*')),
runs AS (
  SELECT *, max(CASE WHEN contains(message, 'producer run begins') THEN line_number END)
              OVER (PARTITION BY log_file ORDER BY line_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
  FROM recs),
pubs AS (
  SELECT log_file, run_start, logged_at, trim(regexp_extract(message, 'sent order no\. (\d+) as (.*)$', 2)) AS order_id
  FROM runs WHERE regexp_matches(message, 'sent order no\. \d+ as '))
SELECT order_id, count(DISTINCT CASE WHEN run_start IS NOT NULL THEN log_file || chr(0) || CAST(run_start AS VARCHAR) END) AS runs,
       count(*) AS publishes, min(logged_at) AS first_published, max(logged_at) AS last_published
FROM pubs
GROUP BY 1
HAVING count(DISTINCT CASE WHEN run_start IS NOT NULL THEN log_file || chr(0) || CAST(run_start AS VARCHAR) END) >= 2
