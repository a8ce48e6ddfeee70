-- uses: quotes
WITH daily AS (
  SELECT currency, TRY_CAST(effective_date AS DATE) AS close_date, count(*) AS n,
         min(rate_vnd) AS low, max(rate_vnd) AS high,
         last(rate_vnd ORDER BY rate_time NULLS FIRST, arrival) AS close_rate
  FROM quotes
  WHERE currency IS NOT NULL AND rate_vnd > 0 AND close_date::VARCHAR = effective_date
    AND close_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
  GROUP BY ALL
), calendar AS (
  SELECT currency,
         unnest(generate_series(min(close_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE
           AS rate_date
  FROM daily
  GROUP BY currency
)
SELECT c.currency, rate_date, if(rate_date = close_date, n, 0) AS quotes,
       if(rate_date = close_date, low, NULL) AS low_rate,
       if(rate_date = close_date, high, NULL) AS high_rate, close_rate, close_date
FROM calendar c ASOF JOIN daily d ON c.currency = d.currency AND c.rate_date >= d.close_date
