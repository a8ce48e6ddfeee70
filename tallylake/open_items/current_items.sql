-- The current receivables and payables under common names.
-- uses: current(receivables), current(payables)
SELECT 'AR' AS ledger, ar_id AS item_id, customer_id AS partner_id, * FROM current_receivables
UNION ALL BY NAME
SELECT 'AP' AS ledger, ap_id AS item_id, vendor_id AS partner_id, * FROM current_payables
