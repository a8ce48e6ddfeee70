-- uses: document_totals
SELECT *, debit_total - credit_total AS difference FROM document_totals WHERE difference <> 0
