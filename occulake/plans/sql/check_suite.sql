-- Failure counts of the bronze, silver and gold layer checks (as of 2025-12-01).
SELECT 'bronze_duplicate_key' AS check_name, 'bronze' AS layer,
       (SELECT count(*) FROM (SELECT merge_key FROM bronze_readings GROUP BY 1 HAVING count(*) >= 2)) AS failures
UNION ALL SELECT 'bronze_null_fields', 'bronze', count(*) FILTER (WHERE location IS NULL OR recorded_timestamp IS NULL
          OR available_spaces_int IS NULL) FROM bronze_readings
UNION ALL SELECT 'bronze_coordinate_range', 'bronze', count(*) FILTER (WHERE
          (latitude_double IS NOT NULL AND NOT latitude_double BETWEEN 50 AND 75)
          OR (longitude_double IS NOT NULL AND NOT longitude_double BETWEEN 0 AND 30)) FROM bronze_readings
UNION ALL SELECT 'bronze_future', 'bronze',
          count(*) FILTER (WHERE recorded_timestamp > TIMESTAMP '2025-12-01 01:00:00') FROM bronze_readings
UNION ALL SELECT 'facts_orphan', 'silver', count(*) FROM occupancy_facts f
          WHERE NOT EXISTS (SELECT 1 FROM location_entities l WHERE l.location_key = f.location_key)
UNION ALL SELECT 'facts_peak_mismatch', 'silver', count(*) FILTER (WHERE is_peak_hour <>
          (recorded_hour BETWEEN 7 AND 9 OR recorded_hour BETWEEN 16 AND 19)) FROM occupancy_facts
UNION ALL SELECT 'facts_sparse_day', 'silver', count(*) FROM (
          SELECT location_key, recorded_date FROM occupancy_facts GROUP BY 1, 2 HAVING count(*) < 6)
UNION ALL SELECT 'locations_bad_category', 'silver', count(*) FILTER (WHERE location_category IS NULL
          OR location_category NOT IN ('transport_hub', 'city_center', 'recreational', 'residential'))
          FROM location_entities
UNION ALL SELECT 'report_score_range', 'gold', count(*) FILTER (WHERE overall_performance_score IS NOT NULL
          AND NOT overall_performance_score BETWEEN 0 AND 100) FROM performance_report
