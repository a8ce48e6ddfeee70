WITH split AS (
  SELECT *, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1) AS raw,
         list_transform(raw, lambda v: if(v LIKE '"%', replace(v[2:-2], '""', '"'), v)) AS f,
         list_transform(f, lambda v: if(regexp_full_match(v, '-?[0-9]{1,14}(\.[0-9]{1,4})?'),
                                        TRY_CAST(v AS DECIMAL(18, 4)), NULL)) AS numbers,
         list_transform(f, lambda v: if(regexp_full_match(v, '\d\d/\d\d/\d{4}'),
                                        try_strptime(v, '%d/%m/%Y')::DATE, NULL)) AS dates
  FROM invoice_csv_lines
  WHERE line_no > 1
)
SELECT f[14] AS company_code, f[1] AS doc_number, dates[3] AS posting_date,
       dates[2] AS document_date, f[5] AS partner_code, f[7] AS debit_account,
       f[8] AS credit_account, f[11] AS currency, numbers[9] AS amount, numbers[10] AS tax_amount,
       numbers[12] AS exchange_rate,
       (amount::DECIMAL(38, 4) * coalesce(exchange_rate, 1))::DECIMAL(38, 2) AS amount_vnd,
       file_name
FROM split
WHERE len(raw) = 16 AND array_to_string(raw, ',') = line_text
  AND company_code <> '' AND doc_number <> '' AND amount IS NOT NULL AND posting_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY company_code, doc_number
                           ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
