-- uses: checked_messages
SELECT CASE _source_table WHEN 'accounts_receivable' THEN 'silver_receivables'
                          WHEN 'accounts_payable' THEN 'silver_payables'
                          ELSE 'silver_' || _source_table END AS table_name,
       record_key, max(ingested_at) AS loaded_at, arg_max(_is_deleted, seq) AS _is_deleted
FROM checked_messages
WHERE accepted
GROUP BY 1, 2
HAVING (loaded_at AT TIME ZONE 'UTC')::DATE = DATE '2025-06-30'
