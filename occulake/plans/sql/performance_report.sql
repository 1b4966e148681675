-- Daily performance report per location.
WITH d AS (
  SELECT recorded_date, location_key, count(*) AS total_readings,
         count(DISTINCT (hour(recorded_timestamp), minute(recorded_timestamp))) AS unique_time_slots,
         sum(CAST(round(utilization_percentage * 100) AS BIGINT)) AS u,
         max(utilization_percentage) AS peak_utilization_pct,
         count(*) FILTER (WHERE is_peak_hour) AS peak_hour_readings,
         sum(CAST(round(utilization_percentage * 100) AS BIGINT)) FILTER (WHERE is_peak_hour) AS pu,
         count(*) FILTER (WHERE utilization_category = 'at_capacity') AS at_capacity_count,
         count(*) FILTER (WHERE operational_status = 'peak_constraint') AS peak_constraint_count
  FROM occupancy_facts GROUP BY 1, 2
), r AS (
  SELECT *, ((2 * u + total_readings) // (2 * total_readings)) / 100.0 AS avg_utilization_pct,
         CASE WHEN peak_hour_readings > 0 THEN
           ((2 * pu + peak_hour_readings) // (2 * peak_hour_readings)) / 100.0 END
           AS peak_hour_avg_utilization
  FROM d
)
SELECT r.recorded_date, r.location_key, l.location_category, l.business_segment,
       r.total_readings, unique_time_slots, avg_utilization_pct, peak_utilization_pct, peak_hour_readings,
       peak_hour_avg_utilization, at_capacity_count, peak_constraint_count,
       CASE WHEN avg_utilization_pct >= 90 THEN 'Critical - At Capacity'
            WHEN avg_utilization_pct >= 75 THEN 'High - Near Capacity'
            WHEN avg_utilization_pct >= 50 THEN 'Moderate - Good Utilization'
            WHEN avg_utilization_pct >= 25 THEN 'Low - Underutilized'
            ELSE 'Very Low - Significant Opportunity' END AS utilization_status,
       CASE WHEN at_capacity_count > r.total_readings * 0.3 THEN 'Consider Capacity Expansion'
            WHEN peak_constraint_count > r.total_readings * 0.2 THEN 'Address Peak Hour Constraints'
            WHEN avg_utilization_pct < 30 AND l.business_segment LIKE '%premium%' THEN 'Marketing Opportunity'
            ELSE 'Monitor Performance' END AS operational_recommendation,
       CASE WHEN peak_hour_avg_utilization IS NOT NULL THEN
         ((20 * (96 * (4 * CAST(round(avg_utilization_pct * 100) AS BIGINT)
                      + 3 * least(CAST(round(peak_hour_avg_utilization * 100) AS BIGINT), 10000))
                + 30000 * r.total_readings) + 96000) // 192000) / 10.0 END AS overall_performance_score
FROM r JOIN location_entities l USING (location_key)
