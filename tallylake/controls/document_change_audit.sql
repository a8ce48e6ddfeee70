-- uses: headers
WITH compared AS (
  SELECT *, lag(_is_deleted) OVER w AS was_deleted, lag(status) OVER w AS old_status,
         list_filter([
           if(company_code IS DISTINCT FROM lag(company_code) OVER w, 'company_code', NULL),
           if(currency IS DISTINCT FROM lag(currency) OVER w, 'currency', NULL),
           if(fiscal_period IS DISTINCT FROM lag(fiscal_period) OVER w, 'fiscal_period', NULL),
           if(posting_date IS DISTINCT FROM lag(posting_date) OVER w, 'posting_date', NULL),
           if(status IS DISTINCT FROM lag(status) OVER w, 'status', NULL),
           if(total_credit IS DISTINCT FROM lag(total_credit) OVER w, 'total_credit', NULL),
           if(total_debit IS DISTINCT FROM lag(total_debit) OVER w, 'total_debit', NULL)
         ], lambda f: f IS NOT NULL) AS differing
  FROM headers
  WHERE txn_id IS NOT NULL
  WINDOW w AS (PARTITION BY txn_id ORDER BY seq)
)
SELECT kafka_partition, kafka_offset, txn_id, make_timestamptz(_cdc_ts_ms * 1000) AS changed_at,
       if(_is_deleted, 'DELETED', if(was_deleted, 'RESTORED', 'EDITED')) AS action,
       if(action = 'EDITED', differing, []) AS changed_fields,
       NOT was_deleted AND old_status IS NOT DISTINCT FROM 'POSTED' AS was_posted
FROM compared
WHERE _is_deleted <> was_deleted OR (NOT _is_deleted AND NOT was_deleted AND len(differing) > 0)
