-- uses: current(headers)
SELECT txn_id,
       CASE WHEN coalesce(fiscal_period, 0) NOT BETWEEN 1 AND 16 THEN 'PERIOD_OUT_OF_RANGE'
            WHEN posting_date IS NULL THEN 'NO_POSTING_DATE'
            WHEN fiscal_year IS DISTINCT FROM year(posting_date) THEN 'YEAR_MISMATCH'
            WHEN fiscal_period > 12 AND month(posting_date) = 12 THEN NULL
            WHEN fiscal_period <> month(posting_date) THEN 'PERIOD_MISMATCH' END AS finding,
       posting_date, fiscal_year, fiscal_period,
       year(posting_date)::INT AS expected_year, month(posting_date)::INT AS expected_period
FROM current_headers
WHERE finding IS NOT NULL
