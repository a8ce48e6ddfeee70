-- uses: quotes
SELECT kafka_partition, kafka_offset, currency, rate_vnd,
       coalesce(sbv_reference, rate_vnd) AS reference_rate,
       greatest(least(rate_vnd, 1.05 * reference_rate), 0.95 * reference_rate)::DECIMAL(18, 2)
         AS clamped_rate,
       rate_vnd NOT BETWEEN 0.95 * reference_rate AND 1.05 * reference_rate AS was_clamped
FROM quotes
WHERE accepted
