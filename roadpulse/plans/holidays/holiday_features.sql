-- uses: holiday_rollup
SELECT *, (dense_rank() OVER (ORDER BY segment) - 1)::INT AS segment_code FROM holiday_rollup
