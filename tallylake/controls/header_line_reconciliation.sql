-- uses: document_totals, current(headers)
SELECT txn_id,
       CASE WHEN h.txn_id IS NULL THEN 'NO_HEADER' WHEN l.txn_id IS NULL THEN 'NO_LINES'
            ELSE 'TOTAL_MISMATCH' END AS finding,
       total_debit AS header_debit, total_credit AS header_credit,
       coalesce(debit_total, 0) AS line_debit, coalesce(credit_total, 0) AS line_credit,
       coalesce(line_count, 0) AS line_count
FROM current_headers h FULL JOIN document_totals l USING (txn_id)
WHERE (total_debit = debit_total AND total_credit = credit_total) IS NOT TRUE
