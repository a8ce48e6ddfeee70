WITH terms (quote_currency, spread, official) AS (
  VALUES ('USD', 0.005, 25088), ('EUR', 0.008, 27180), ('JPY', 0.006, 163.5), ('SGD', 0.01, 18650)
), polls AS (
  SELECT poll_id, polled_at AT TIME ZONE 'UTC' AS polled,
         CASE WHEN json_valid(response) THEN response::JSON END AS body,
         body -> 'conversion_rates' AS rates,
         coalesce(TRY_CAST(rates ->> 'VND' AS DECIMAL(28, 4)), 25000) AS dollar
  FROM fx_polls
), crossed AS (
  SELECT *, TRY_CAST(rates ->> quote_currency AS DECIMAL(28, 4)) AS per_dollar,
         CASE WHEN quote_currency = 'USD' THEN dollar
              WHEN per_dollar > 0 THEN round(
                ((dollar * 10000000)::HUGEINT // (per_dollar * 10000)::HUGEINT)::DECIMAL(24, 0)
                * 0.001, 2)
         END::DECIMAL(28, 4) AS rate
  FROM polls, terms
  WHERE (body ->> 'result') = 'success' AND json_type(rates) = 'OBJECT'
)
SELECT poll_id, quote_currency,
       'FX_' || quote_currency || strftime(polled, '_%Y%m%d_%H') AS message_key,
       rate::DECIMAL(18, 4) AS vnd_per_unit,
       (rate * (1 - spread))::DECIMAL(18, 2) AS bank_buying_rate,
       (rate * (1 + spread))::DECIMAL(18, 2) AS bank_selling_rate,
       official::DECIMAL(18, 2) AS sbv_reference,
       ((((rate - official) * 100000000)::HUGEINT // (official * 10)::HUGEINT)::DECIMAL(24, 0)
        * 0.00001)::DECIMAL(18, 4) AS deviation_pct,
       polled::DATE AS rate_date, year(polled)::INT AS fiscal_year,
       month(polled)::INT AS fiscal_period
FROM crossed
WHERE rate IS NOT NULL
