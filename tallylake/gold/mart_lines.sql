-- The live silver lines under posted silver headers.
-- uses: silver_general_ledger, silver_transactions
SELECT l.*, coalesce(l.amount_vnd, l.amount) AS value, h.company_code, h.fiscal_year,
       h.fiscal_period, h.posting_month, h._is_deleted AS header_deleted
FROM silver_general_ledger l JOIN silver_transactions h USING (txn_id)
WHERE NOT l._is_deleted AND h.status = 'POSTED'
