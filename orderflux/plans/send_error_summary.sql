-- Per day and error type: failed sends and the error text of the earliest one.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
recs AS (
  SELECT log_file, line_number,
         strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message
  FROM lines
  WHERE regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*')),
fails AS (
  SELECT log_file, line_number, logged_at, regexp_extract(message, 'send failed: (.*)$', 1) AS error
  FROM recs WHERE regexp_matches(message, 'send failed: '))
SELECT CAST(logged_at AS DATE) AS day, trim(split_part(error, ':', 1)) AS error_type, count(*) AS failures,
       arg_min(error, (logged_at, log_file, line_number)) AS example
FROM fails
GROUP BY 1, 2
