-- Every header message with the rules it breaks.
-- uses: headers
SELECT *,
       list_filter(CASE
         WHEN shape = 'UNREADABLE' THEN ['MALFORMED_JSON']
         WHEN _is_deleted THEN [CASE WHEN txn_id IS NULL THEN 'NULL_TXN_ID' END]
         ELSE [
           CASE WHEN least(total_debit, total_credit) < 0 THEN 'NEGATIVE_AMOUNT' END,
           CASE WHEN coalesce(status, '') NOT IN ('POSTED', 'DRAFT', 'VOID')
                THEN 'INVALID_STATUS' END,
           CASE WHEN txn_id IS NULL THEN 'NULL_TXN_ID' END,
           CASE WHEN company_code IS NULL THEN 'NULL_COMPANY_CODE' END,
           CASE WHEN coalesce(currency, '') NOT IN ('VND', 'USD', 'EUR', 'JPY', 'SGD')
                THEN 'INVALID_CURRENCY' END,
           CASE WHEN total_debit = 0 AND total_credit = 0 THEN 'AMOUNT_ZERO' END,
           CASE WHEN posting_date > DATE '2025-06-30' THEN 'FUTURE_POSTING_DATE' END
         ] END, lambda e: e IS NOT NULL) AS all_errors,
       len(all_errors) = 0 AS accepted
FROM headers
