-- uses: headers, lines, receivables, payables, customers, vendors, cost_centers
WITH changes (topic, record_key, seq, _is_deleted) AS (
  SELECT 'erp.transactions', record_key, seq, _is_deleted FROM headers
  UNION ALL SELECT 'erp.general_ledger', record_key::VARCHAR, seq, _is_deleted FROM lines
  UNION ALL SELECT 'erp.accounts_receivable', record_key::VARCHAR, seq, _is_deleted FROM receivables
  UNION ALL SELECT 'erp.accounts_payable', record_key::VARCHAR, seq, _is_deleted FROM payables
  UNION ALL SELECT 'erp.customers', record_key, seq, _is_deleted FROM customers
  UNION ALL SELECT 'erp.vendors', record_key, seq, _is_deleted FROM vendors
  UNION ALL SELECT 'erp.cost_centers', record_key, seq, _is_deleted FROM cost_centers
), newest AS (
  SELECT * FROM changes
  WHERE record_key IS NOT NULL
  QUALIFY seq = max(seq) OVER (PARTITION BY topic, record_key)
), topics (topic) AS (
  VALUES ('erp.transactions'), ('erp.general_ledger'), ('erp.accounts_receivable'),
         ('erp.accounts_payable'), ('erp.customers'), ('erp.vendors'), ('erp.cost_centers')
)
SELECT topic, count(*) FILTER (NOT _is_deleted) AS current_records,
       count(*) FILTER (_is_deleted) AS deleted_records
FROM topics LEFT JOIN newest USING (topic)
GROUP BY topic
