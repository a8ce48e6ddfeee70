-- uses: customers
WITH marked AS (
  SELECT *, (customer_name, sales_region, credit_limit, payment_terms, is_active) AS tracked,
         NOT _is_deleted AND (lag(_is_deleted, 1, true) OVER w
                              OR tracked IS DISTINCT FROM lag(tracked) OVER w) AS starts
  FROM customers
  WHERE customer_id IS NOT NULL AND _cdc_ts_ms IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
)
SELECT customer_id, (count(*) FILTER (starts) OVER w)::INT AS version_no, customer_name,
       sales_region, credit_limit, payment_terms, is_active,
       make_timestamptz(_cdc_ts_ms * 1000) AS valid_from, lead(valid_from) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM marked
WHERE starts OR _is_deleted
WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
QUALIFY starts
