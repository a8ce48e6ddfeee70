-- uses: checked_messages
WITH newest AS (
  SELECT * FROM checked_messages
  WHERE record_key IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY _source_table, record_key)
), accepted AS (
  SELECT * FROM checked_messages
  WHERE accepted
  QUALIFY seq = max(seq) OVER (PARTITION BY _source_table, record_key)
)
SELECT _source_table AS source_table, record_key, n.all_errors[1] AS error_type,
       CASE a._is_deleted WHEN false THEN 'STALE' WHEN true THEN 'DELETED' ELSE 'MISSING' END
         AS silver_state
FROM newest n LEFT JOIN accepted a USING (_source_table, record_key)
WHERE NOT n.accepted
