-- Maximal runs of missing offsets between each partition's first and last record.
WITH offs AS (SELECT DISTINCT topic, "partition", "offset" FROM order_messages),
nexts AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM offs)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM nexts
WHERE nxt - "offset" > 1
