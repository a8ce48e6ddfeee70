-- uses: quotes
SELECT currency, rate_vnd, effective_date, fetched_at, source, bank_buying_rate,
       bank_selling_rate, sbv_reference, deviation_pct, fiscal_year, fiscal_period
FROM quotes
WHERE accepted
QUALIFY arrival = max(arrival) OVER (PARTITION BY currency)
