-- The messages of an invoice table with the fields that receivables and payables share.
-- uses: decoded($1)
SELECT *,
       r ->> 'txn_id' AS txn_id,
       r ->> 'invoice_no' AS invoice_no,
       DATE '1970-01-01' + TRY_CAST(r ->> 'invoice_date' AS INT) AS invoice_date,
       DATE '1970-01-01' + TRY_CAST(r ->> 'due_date' AS INT) AS due_date,
       TRY_CAST(r ->> 'amount' AS DECIMAL(18, 2)) AS amount,
       r ->> 'currency' AS currency,
       TRY_CAST(r ->> 'amount_vnd' AS DECIMAL(18, 2)) AS amount_vnd,
       TRY_CAST(r ->> 'paid_amount' AS DECIMAL(18, 2)) AS paid_amount,
       TRY_CAST(r ->> 'overdue_days' AS INT) AS overdue_days,
       r ->> 'status' AS status,
       r ->> 'plant' AS plant,
       DATE '1970-01-01' + TRY_CAST(r ->> 'cleared_date' AS INT) AS cleared_date,
       make_timestamptz(TRY_CAST(r ->> 'created_at' AS BIGINT)) AS created_at,
       make_timestamptz(TRY_CAST(r ->> 'updated_at' AS BIGINT)) AS updated_at,
       amount::DECIMAL(38, 2) - coalesce(paid_amount, 0) AS outstanding_amount,
       amount_vnd::DECIMAL(38, 2) - coalesce(paid_amount, 0) AS outstanding_vnd,
       coalesce(overdue_days, DATE '2025-06-30' - due_date) AS age,
       CASE WHEN status = 'PAID' THEN 'PAID'
            WHEN age <= 0 THEN 'CURRENT'
            WHEN age <= 30 THEN '1_30_DAYS'
            WHEN age <= 60 THEN '31_60_DAYS'
            WHEN age <= 90 THEN '61_90_DAYS'
            ELSE 'OVER_90_DAYS' END AS aging_bucket,
       strftime(invoice_date, '%Y-%m') AS invoice_month
FROM decoded_$1
