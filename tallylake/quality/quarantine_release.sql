-- Right after a load, only the eased cost center rule frees anything.
-- uses: checked_lines
SELECT 'general_ledger' AS source_table, kafka_partition, kafka_offset,
       gl_id::VARCHAR AS record_key, all_errors[1] AS former_error
FROM checked_lines
WHERE all_errors = ['MISSING_COST_CENTER']
  AND account_id IN (SELECT account_id FROM chart_of_accounts WHERE NOT allows_cost_center)
