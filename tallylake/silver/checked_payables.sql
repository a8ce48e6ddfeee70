-- Every payable message with the rules it breaks.
-- uses: payables
SELECT *,
       list_filter(CASE
         WHEN shape = 'UNREADABLE' THEN ['MALFORMED_JSON']
         WHEN _is_deleted THEN [CASE WHEN ap_id IS NULL THEN 'NULL_KEY' END]
         ELSE [
           CASE WHEN ap_id IS NULL THEN 'NULL_KEY' END,
           CASE WHEN vendor_id IS NULL THEN 'NULL_VENDOR_ID' END,
           CASE WHEN outstanding_amount < 0 THEN 'PAID_EXCEEDS_AMOUNT' END,
           CASE WHEN invoice_date > DATE '2025-06-30' THEN 'FUTURE_INVOICE_DATE' END,
           CASE WHEN amount < 0 THEN 'NEGATIVE_AMOUNT' END,
           CASE WHEN coalesce(status, '') NOT IN ('OPEN', 'PARTIAL', 'PAID', 'OVERDUE')
                THEN 'INVALID_STATUS' END
         ] END, lambda e: e IS NOT NULL) AS all_errors,
       len(all_errors) = 0 AS accepted
FROM payables
