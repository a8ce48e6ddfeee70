-- Every exchange rate message with its typed fields.
-- uses: decoded(feed_bronze)
SELECT * EXCLUDE (r),
       r ->> 'quote_currency' AS currency,
       TRY_CAST(r ->> 'vnd_per_unit' AS DECIMAL(18, 4)) AS rate_vnd,
       r ->> 'rate_date' AS effective_date,
       r ->> 'rate_time' AS rate_time,
       r ->> 'timestamp' AS fetched_at,
       r ->> 'source' AS source,
       TRY_CAST(r ->> 'bank_buying_rate' AS DECIMAL(18, 4)) AS bank_buying_rate,
       TRY_CAST(r ->> 'bank_selling_rate' AS DECIMAL(18, 4)) AS bank_selling_rate,
       TRY_CAST(r ->> 'sbv_reference' AS DECIMAL(18, 4)) AS sbv_reference,
       TRY_CAST(r ->> 'deviation_pct' AS DECIMAL(18, 4)) AS deviation_pct,
       TRY_CAST(r ->> 'fiscal_year' AS INT) AS fiscal_year,
       TRY_CAST(r ->> 'fiscal_period' AS INT) AS fiscal_period,
       currency IS NOT NULL AND rate_vnd IS NOT NULL AS accepted
FROM decoded_feed_bronze
WHERE topic = 'erp.fx_rates'
