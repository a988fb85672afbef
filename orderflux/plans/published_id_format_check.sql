-- Per publish record: the published id against ORDER- plus the number padded to six digits.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
recs AS (
  SELECT log_file, line_number,
         strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         regexp_extract(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message
  FROM lines
  WHERE regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*')),
pubs AS (
  SELECT log_file, line_number,
         CAST(regexp_extract(message, 'sent order no\. (\d+) as (.*)$', 1) AS BIGINT) AS order_number,
         trim(regexp_extract(message, 'sent order no\. (\d+) as (.*)$', 2)) AS order_id
  FROM recs WHERE regexp_matches(message, 'sent order no\. \d+ as '))
SELECT log_file, line_number, order_number, order_id, printf('ORDER-%06d', order_number) AS expected_id,
       order_id = printf('ORDER-%06d', order_number) AS matches
FROM pubs
