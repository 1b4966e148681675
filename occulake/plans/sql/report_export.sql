-- The report columns written to CSV and read back.
SELECT recorded_date, location_key, avg_utilization_pct, operational_recommendation, overall_performance_score
FROM performance_report
