-- One row per producer run: start, first order number, publishes, failures and stop time.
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
  FROM recs)
SELECT log_file, run_start AS start_line,
       max(CASE WHEN line_number = run_start THEN logged_at END) AS started_at,
       max(CASE WHEN line_number = run_start THEN TRY_CAST(NULLIF(regexp_extract(message, 'first_number=(\d+)', 1), '') AS BIGINT) END) AS start_number,
       count(*) FILTER (WHERE regexp_matches(message, 'sent order no\. \d+ as ')) AS published,
       count(*) FILTER (WHERE contains(message, 'send failed')) AS failed,
       arg_min(logged_at, line_number) FILTER (WHERE contains(message, 'stop requested by signal')) AS ended_at
FROM runs
WHERE run_start IS NOT NULL
GROUP BY 1, 2
