-- Counts at the source files (published lines), in the topic and in the landed table.
WITH c AS (
  SELECT 'source' AS stage,
         count(*) FILTER (WHERE contains(file_name, 'user_behavior.log')
             OR (NOT ends_with(file_name, '.tmp') AND NOT regexp_full_match(line, '[ \t\n\v\f\r]*')))::BIGINT AS n
  FROM behavior_lines
  UNION ALL SELECT 'topic', count(*)::BIGINT FROM topic_records
  UNION ALL SELECT 'table', count(*)::BIGINT FROM landed_events
)
SELECT stage, n, n - (SELECT n FROM c WHERE stage = 'source') AS diff_from_source FROM c
