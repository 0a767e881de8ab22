-- uses: hourly_features
SELECT *,
       (rank() OVER (PARTITION BY road, month_start ORDER BY congested_hours DESC))::INT
         AS congestion_rank
FROM (
  SELECT date_trunc('month', obs_date)::DATE AS month_start, segment, left(segment, 2) AS road,
         count(*) AS hours, count(*) FILTER (speed < 50) AS congested_hours
  FROM hourly_features WHERE vehicle_type = 31 GROUP BY ALL
)
QUALIFY congested_hours > 0 AND congestion_rank <= 3
