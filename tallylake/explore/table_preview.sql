-- uses: silver_transactions
SELECT txn_id, total_debit, currency, status, _is_deleted
FROM silver_transactions
ORDER BY txn_id
LIMIT 20
