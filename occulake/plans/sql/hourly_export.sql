-- Rows of bronze per reading date and hour partition.
SELECT strftime(recorded_timestamp, '%Y-%m-%d_%H') AS partition_key, count(*) AS "rows"
FROM bronze_readings GROUP BY 1
