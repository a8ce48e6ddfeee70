-- uses: current(headers)
WITH successors AS (
  SELECT txn_id, 'SAME_NUMBER' AS reason, lag(txn_id) OVER w AS previous_txn_id,
         epoch_us(entry_date) - epoch_us(lag(entry_date) OVER w) AS gap
  FROM current_headers
  WHERE company_code IS NOT NULL AND fiscal_year IS NOT NULL AND doc_number IS NOT NULL
  WINDOW w AS (PARTITION BY company_code, fiscal_year, doc_number
               ORDER BY entry_date NULLS FIRST, txn_id)
  UNION ALL
  SELECT txn_id, 'SAME_CONTENT', lag(txn_id) OVER w,
         epoch_us(entry_date) - epoch_us(lag(entry_date) OVER w) AS gap
  FROM current_headers
  WHERE company_code IS NOT NULL AND doc_type IS NOT NULL AND reference <> ''
    AND currency IS NOT NULL AND total_debit IS NOT NULL AND entry_date IS NOT NULL
  WINDOW w AS (PARTITION BY company_code, doc_type, reference, currency, total_debit
               ORDER BY entry_date, txn_id)
  QUALIFY gap <= 86400000000
)
SELECT txn_id, reason, previous_txn_id, gap // 1000000 AS gap_seconds
FROM successors
WHERE previous_txn_id IS NOT NULL
