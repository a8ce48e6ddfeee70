-- uses: silver_transactions, current(headers)
WITH examined AS (
  SELECT 'silver' AS dataset, true AS is_row, * FROM silver_transactions WHERE NOT _is_deleted
  UNION ALL BY NAME SELECT 'source' AS dataset, true AS is_row, * FROM current_headers
  UNION ALL BY NAME SELECT unnest(['silver', 'source']) AS dataset, false AS is_row
), verdicts AS (
  SELECT dataset, is_row, unnest([
    {expectation: 'not_null', column_name: 'txn_id', holds: txn_id IS NOT NULL},
    {expectation: 'not_null', column_name: 'company_code', holds: company_code IS NOT NULL},
    {expectation: 'in_set', column_name: 'status', holds: status IN ('POSTED', 'DRAFT', 'VOID')},
    {expectation: 'at_least_zero', column_name: 'total_debit', holds: total_debit >= 0},
    {expectation: 'at_least_zero', column_name: 'total_credit', holds: total_credit >= 0}
  ], recursive := true)
  FROM examined
)
SELECT dataset, expectation, column_name,
       count(*) FILTER (is_row) AS element_count,
       count(holds) FILTER (is_row) AS evaluated_count,
       count(*) FILTER (is_row AND NOT holds) AS unexpected_count,
       100 * unexpected_count / nullif(evaluated_count, 0) AS unexpected_pct,
       unexpected_count = 0 AS success,
       bool_and(success) OVER (PARTITION BY dataset) AS suite_success
FROM verdicts
GROUP BY dataset, expectation, column_name
