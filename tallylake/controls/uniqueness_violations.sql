-- uses: current(lines), current(receivables), current(payables)
WITH held (source_table, key_value, line_item, id) AS (
  SELECT 'general_ledger', txn_id, line_item, gl_id FROM current_lines WHERE line_item IS NOT NULL
  UNION ALL SELECT 'accounts_receivable', invoice_no, NULL, ar_id FROM current_receivables
  UNION ALL SELECT 'accounts_payable', invoice_no, NULL, ap_id FROM current_payables
)
SELECT source_table, key_value, line_item, count(*) AS record_count, min(id) AS first_id,
       max(id) AS last_id
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
