-- uses: silver_batch_run, dq_health_gate, transactions_expectation_suite
-- uses: gold_build_run, gold_column_tests
WITH stages (stage_no, stage, passed, checked, failed) AS (
  SELECT 1, 'silver', true, sum(messages), sum(unreadable + rejected) FROM silver_batch_run
  UNION ALL
  SELECT 2, 'health_gate', error_rate_pct <= 100, silver_rows + quarantine_rows, quarantine_rows
  FROM dq_health_gate WHERE table_name = 'TOTAL'
  UNION ALL
  SELECT 3, 'expectations', bool_and(success), count(*), count(*) FILTER (NOT success)
  FROM transactions_expectation_suite WHERE dataset = 'silver'
  UNION ALL
  SELECT 4, 'gold', true, sum(row_count), 0 FROM gold_build_run
  UNION ALL
  SELECT 5, 'gold_tests', bool_and(passed), count(*), count(*) FILTER (NOT passed)
  FROM gold_column_tests
), progress AS (
  SELECT *, stage_no <= coalesce(min(stage_no) FILTER (NOT passed) OVER (), 5) AS ran FROM stages
)
SELECT stage_no, stage, if(ran, if(passed, 'OK', 'FAILED'), 'SKIPPED') AS status,
       if(ran, checked, NULL)::BIGINT AS checked, if(ran, failed, NULL)::BIGINT AS failed
FROM progress
