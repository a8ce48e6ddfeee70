-- Every ledger line message with the rules it breaks.
-- uses: lines
SELECT *,
       list_filter(CASE
         WHEN shape = 'UNREADABLE' THEN ['MALFORMED_JSON']
         WHEN _is_deleted THEN [CASE WHEN gl_id IS NULL THEN 'NULL_KEY' END]
         ELSE [
           CASE WHEN gl_id IS NULL THEN 'NULL_KEY' END,
           CASE WHEN debit_credit = 'D' AND amount < 0 THEN 'NEGATIVE_AMOUNT' END,
           CASE WHEN cost_center IS NULL THEN 'MISSING_COST_CENTER' END,
           CASE WHEN amount = 0 THEN 'AMOUNT_ZERO' END
         ] END, lambda e: e IS NOT NULL) AS all_errors,
       len(all_errors) = 0 AS accepted
FROM lines
