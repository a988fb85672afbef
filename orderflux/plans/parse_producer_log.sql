-- One structured row per log record, continuation lines joined into detail.
WITH lines AS (SELECT DISTINCT log_file, line_number, line FROM producer_log),
tagged AS (
  SELECT *, regexp_full_match(line, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - \S+ - \S+ - .*') AS is_record FROM lines),
owned AS (
  SELECT *, max(CASE WHEN is_record THEN line_number END)
              OVER (PARTITION BY log_file ORDER BY line_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM tagged),
details AS (
  SELECT log_file, owner, string_agg(line, chr(10) ORDER BY line_number) AS detail
  FROM owned WHERE NOT is_record AND owner IS NOT NULL GROUP BY 1, 2)
SELECT t.log_file, t.line_number,
       strptime(substr(t.line, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
       regexp_extract(t.line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 1) AS logger,
       regexp_extract(t.line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 2) AS level,
       regexp_extract(t.line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3} - (\S+) - (\S+) - (.*)$', 3) AS message,
       d.detail
FROM tagged t LEFT JOIN details d ON d.log_file = t.log_file AND d.owner = t.line_number
WHERE t.is_record
