-- uses: bronze_rows, silver_batch_run, dq_health_gate, gold_build_run
SELECT *,
       coalesce(100 * silver_rows / nullif(silver_rows + quarantine_rows, 0), 100) AS pass_rate_pct
FROM (
  SELECT (SELECT count(*) FROM bronze_rows) AS bronze_rows,
         (SELECT sum(silver_rows)::BIGINT FROM silver_batch_run) AS silver_rows,
         (SELECT quarantine_rows FROM dq_health_gate WHERE table_name = 'TOTAL') AS quarantine_rows,
         (SELECT sum(row_count)::BIGINT FROM gold_build_run) AS gold_rows,
         (SELECT count(*) FROM gold_build_run WHERE row_count > 0) AS gold_marts
)
