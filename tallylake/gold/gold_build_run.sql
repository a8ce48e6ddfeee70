-- uses: mart_rows
SELECT mart, if(count(content) > 0, 'WRITTEN', 'SKIPPED') AS status, count(content) AS row_count,
       TIMESTAMPTZ '2025-06-30 12:00:00+00' AS computed_at
FROM mart_rows
GROUP BY mart
