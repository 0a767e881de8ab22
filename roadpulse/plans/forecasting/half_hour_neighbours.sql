-- What the half-hour forecast returns besides its prediction.
-- uses: car_slots
SELECT segment, slot, speed,
       (SELECT avg(a.speed) FROM car_slots a
        WHERE a.slot = c.slot AND left(a.segment, 8) = right(c.segment, 8)
          AND a.segment <> c.segment) AS ahead_speed,
       (SELECT l.speed FROM car_slots l
        WHERE l.segment = c.segment AND l.slot = c.slot + INTERVAL 30 MINUTES) AS later_speed
FROM car_slots c
WHERE slot >= TIMESTAMP '2020-10-01'
