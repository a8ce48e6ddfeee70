-- uses: checked_messages
SELECT kafka_partition, kafka_offset, _source_table, txn_id, _error_type, _error_column,
       all_errors, raw_payload, _quarantined_at
FROM checked_messages
WHERE NOT accepted AND _source_table = 'transactions'
