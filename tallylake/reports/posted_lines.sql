-- The current debit and credit lines under current posted headers.
-- uses: current(lines), current(headers)
SELECT l.*, coalesce(l.amount_vnd, l.amount, 0) AS value,
       CASE l.debit_credit WHEN 'D' THEN 1 ELSE -1 END AS direction,
       h.company_code, h.doc_type, h.fiscal_year, h.posting_date, h.posting_month, h.currency,
       h.exchange_rate
FROM current_lines l JOIN current_headers h USING (txn_id)
WHERE h.status = 'POSTED' AND l.debit_credit IN ('D', 'C')
