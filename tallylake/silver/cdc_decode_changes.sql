-- uses: headers
SELECT kafka_partition, kafka_offset, shape, _cdc_op, _cdc_ts_ms, _is_deleted, txn_id, doc_number,
       doc_type, company_code, fiscal_year, fiscal_period, posting_date, document_date, entry_date,
       reference, header_text, currency, exchange_rate, total_debit, total_credit, status,
       created_by, source_system, reversal_doc, _updated_at, posting_month
FROM headers
