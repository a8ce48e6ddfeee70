-- Every header message with its typed fields.
-- uses: decoded(transactions_bronze)
SELECT * EXCLUDE (r),
       r ->> 'txn_id' AS txn_id,
       r ->> 'doc_number' AS doc_number,
       r ->> 'doc_type' AS doc_type,
       r ->> 'company_code' AS company_code,
       TRY_CAST(r ->> 'fiscal_year' AS INT) AS fiscal_year,
       TRY_CAST(r ->> 'fiscal_period' AS INT) AS fiscal_period,
       DATE '1970-01-01' + TRY_CAST(r ->> 'posting_date' AS INT) AS posting_date,
       DATE '1970-01-01' + TRY_CAST(r ->> 'document_date' AS INT) AS document_date,
       make_timestamptz(TRY_CAST(r ->> 'entry_date' AS BIGINT)) AS entry_date,
       r ->> 'reference' AS reference,
       r ->> 'header_text' AS header_text,
       r ->> 'currency' AS currency,
       TRY_CAST(r ->> 'exchange_rate' AS DECIMAL(10, 5)) AS exchange_rate,
       TRY_CAST(r ->> 'total_debit' AS DECIMAL(18, 2)) AS total_debit,
       TRY_CAST(r ->> 'total_credit' AS DECIMAL(18, 2)) AS total_credit,
       r ->> 'status' AS status,
       r ->> 'created_by' AS created_by,
       r ->> 'source_system' AS source_system,
       r ->> 'reversal_doc' AS reversal_doc,
       make_timestamptz(TRY_CAST(r ->> '_updated_at' AS BIGINT)) AS _updated_at,
       strftime(posting_date, '%Y-%m') AS posting_month,
       txn_id AS record_key
FROM decoded_transactions_bronze
