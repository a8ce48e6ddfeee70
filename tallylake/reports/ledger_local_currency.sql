-- uses: current(lines), current(headers), silver_fx_rates
SELECT gl_id, h.currency, amount,
       if(h.currency = 'VND', 1, coalesce(rate_vnd, 1)) AS rate,
       coalesce(h.currency = 'VND' OR rate_vnd IS NOT NULL, false) AS rate_known,
       round(amount::DECIMAL(38, 2) * rate, 2) AS converted_vnd
FROM current_lines
LEFT JOIN current_headers h USING (txn_id)
LEFT JOIN silver_fx_rates q ON q.currency = h.currency
