-- Mean free spaces per location on 2025-10-15 between 08 and 18 h.
SELECT location, count(*) AS readings, avg(available_spaces_int) AS avg_free
FROM bronze_readings
WHERE recorded_date = DATE '2025-10-15' AND hour(recorded_timestamp) BETWEEN 8 AND 18
GROUP BY 1
