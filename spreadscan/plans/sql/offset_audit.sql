SELECT topic, partition_no, count(*) AS rows_read, count(DISTINCT offset_no) AS offsets_seen,
       rows_read - offsets_seen AS reread, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       sum(hole)::BIGINT AS missing, count(*) FILTER (hole > 0) AS gaps, max(hole) AS longest_gap
FROM (
    SELECT *, greatest(offset_no - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no) - 1, 0) AS hole
    FROM topic_records
)
GROUP BY topic, partition_no
