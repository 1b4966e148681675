-- Report rows of the last 30 days before 2025-12-01.
SELECT recorded_date, location_key, avg_utilization_pct, utilization_status, operational_recommendation,
       overall_performance_score
FROM performance_report WHERE recorded_date >= DATE '2025-11-01'
