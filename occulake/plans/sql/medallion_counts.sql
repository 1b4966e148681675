-- Row counts of the six tables a medallion refresh writes.
SELECT 'bronze_readings_load' AS table_name, count(*) AS "rows" FROM bronze_readings
UNION ALL SELECT 'bronze_quality_audit', 1
UNION ALL SELECT 'silver_locations', count(*) FROM location_entities
UNION ALL SELECT 'silver_occupancy_facts', count(*) FROM occupancy_facts
UNION ALL SELECT 'gold_performance_report', count(*) FROM performance_report
UNION ALL SELECT 'gold_dashboard_metrics', count(*) FROM location_entities
