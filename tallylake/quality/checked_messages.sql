-- The messages of the four checked tables with their first error and the column it blames.
-- uses: checked_headers, checked_lines, checked_receivables, checked_payables
SELECT *, all_errors[1] AS _error_type, ingested_at AS _quarantined_at,
       CASE _error_type
         WHEN 'MALFORMED_JSON' THEN 'raw_payload'
         WHEN 'NULL_KEY' THEN key_column
         WHEN 'NULL_TXN_ID' THEN 'txn_id'
         WHEN 'NEGATIVE_AMOUNT' THEN if(key_column = 'txn_id', 'total_debit/total_credit', 'amount')
         WHEN 'AMOUNT_ZERO' THEN 'total_debit/total_credit'
         WHEN 'INVALID_STATUS' THEN 'status'
         WHEN 'INVALID_CURRENCY' THEN 'currency'
         WHEN 'NULL_COMPANY_CODE' THEN 'company_code'
         WHEN 'NULL_CUSTOMER_ID' THEN 'customer_id'
         WHEN 'NULL_VENDOR_ID' THEN 'vendor_id'
         WHEN 'MISSING_COST_CENTER' THEN 'cost_center'
         WHEN 'PAID_EXCEEDS_AMOUNT' THEN 'paid_amount'
         WHEN 'FUTURE_POSTING_DATE' THEN 'posting_date'
         WHEN 'FUTURE_INVOICE_DATE' THEN 'invoice_date'
       END AS _error_column
FROM (
  SELECT 'transactions' AS _source_table, 'txn_id' AS key_column, * FROM checked_headers
  UNION ALL BY NAME
  SELECT 'general_ledger' AS _source_table, 'gl_id' AS key_column, * FROM checked_lines
  UNION ALL BY NAME
  SELECT 'accounts_receivable' AS _source_table, 'ar_id' AS key_column, * FROM checked_receivables
  UNION ALL BY NAME
  SELECT 'accounts_payable' AS _source_table, 'ap_id' AS key_column, * FROM checked_payables
)
