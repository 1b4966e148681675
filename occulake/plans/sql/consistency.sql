-- One row per delta row and broken capacity/occupancy/rate rule.
SELECT merge_key, pipeline_run_id, rule, available_spaces, total_spaces, current_occupancy, utilization_rate
FROM (
  SELECT *, unnest(list_filter([
      CASE WHEN available_spaces < 0 THEN 'negative_spaces' END,
      CASE WHEN available_spaces > total_spaces THEN 'over_capacity' END,
      CASE WHEN current_occupancy + available_spaces <> total_spaces THEN 'occupancy_mismatch' END,
      CASE WHEN utilization_rate IS NOT NULL AND total_spaces > 0
                AND abs(utilization_rate - CAST(current_occupancy AS DOUBLE) * 100 / total_spaces) > 0.01
           THEN 'rate_mismatch' END,
      CASE WHEN utilization_rate IS NULL THEN 'missing_rate' END], lambda x: x IS NOT NULL)) AS rule
  FROM delta_batches
)
