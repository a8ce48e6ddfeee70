-- uses: bronze_rows
SELECT CASE table_name WHEN 'transactions_bronze' THEN 'erp.transactions'
                       WHEN 'general_ledger_bronze' THEN 'erp.general_ledger'
                       WHEN 'ar_bronze' THEN 'erp.accounts_receivable'
                       WHEN 'ap_bronze' THEN 'erp.accounts_payable' ELSE topic END AS topic,
       kafka_partition, count(*) AS row_count, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, count(*) - count(raw_payload) AS null_payloads,
       coalesce(sum(strlen(raw_payload)), 0)::BIGINT AS payload_bytes
FROM bronze_rows
GROUP BY 1, 2
