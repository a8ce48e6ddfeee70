-- uses: current(headers), current(lines), current(receivables), current(payables)
-- uses: current(customers), current(vendors), current(cost_centers)
WITH children AS (
  SELECT 'general_ledger' AS source_table, gl_id AS record_id,
         txn_id, account_id, cost_center, plant, customer_id, vendor_id
  FROM current_lines
  UNION ALL
  SELECT 'accounts_receivable', ar_id, txn_id, NULL, NULL, plant, customer_id, NULL
  FROM current_receivables
  UNION ALL
  SELECT 'accounts_payable', ap_id, txn_id, NULL, NULL, plant, NULL, vendor_id
  FROM current_payables
), parents (column_name, missing_value) AS (
  SELECT 'txn_id', txn_id FROM current_headers
  UNION ALL SELECT 'account_id', account_id FROM chart_of_accounts
  UNION ALL SELECT 'cost_center', cost_center_id FROM current_cost_centers
  UNION ALL SELECT 'plant', plant_id FROM plants
  UNION ALL SELECT 'customer_id', customer_id FROM current_customers
  UNION ALL SELECT 'vendor_id', vendor_id FROM current_vendors
), links AS (
  UNPIVOT children ON txn_id, account_id, cost_center, plant, customer_id, vendor_id
  INTO NAME column_name VALUE missing_value
)
SELECT * FROM links ANTI JOIN parents USING (column_name, missing_value)
