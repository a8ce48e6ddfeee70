-- uses: checked_messages
SELECT _source_table, kafka_partition, kafka_offset, coalesce(ar_id, ap_id) AS item_id,
       _error_type, _error_column, all_errors, raw_payload, _quarantined_at
FROM checked_messages
WHERE NOT accepted AND _source_table IN ('accounts_receivable', 'accounts_payable')
