-- The live silver receivables and payables that are not paid.
-- uses: silver_receivables, silver_payables
SELECT * FROM (
  SELECT 'AR' AS ledger, ar_id AS item_id, * FROM silver_receivables
  UNION ALL BY NAME
  SELECT 'AP' AS ledger, ap_id AS item_id, * FROM silver_payables
)
WHERE NOT _is_deleted AND status <> 'PAID'
