-- uses: car_slots
SELECT segment, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots, lowest AS speed
FROM (
  SELECT *,
         slot - to_minutes(5 * row_number() OVER (PARTITION BY segment, lowest ORDER BY slot))
           AS run
  FROM car_slots WHERE lowest = highest
)
GROUP BY segment, lowest, run
HAVING count(*) >= 6
