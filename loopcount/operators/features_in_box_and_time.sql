-- standalone
SELECT * FROM volume_features
WHERE location.lon BETWEEN 144.90 AND 145.05 AND location.lat BETWEEN -37.90 AND -37.75
  AND "timestamp" >= TIMESTAMP '2024-02-28 07:00:00' AND "timestamp" < TIMESTAMP '2024-02-28 10:00:00'
