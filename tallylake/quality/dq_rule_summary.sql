-- uses: gold_dq_monitoring
SELECT coalesce(m.error_type, 'ALL') AS error_type,
       coalesce(sum(error_count), 0)::BIGINT AS total_errors,
       count(DISTINCT m.error_type) AS rules_broken,
       count(DISTINCT source_table) AS tables_hit,
       coalesce(list_sort(list(DISTINCT source_table)), []) AS source_tables
FROM gold_dq_monitoring m
GROUP BY ROLLUP (m.error_type)
