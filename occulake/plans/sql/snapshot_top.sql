-- Five largest absolute changes per round.
SELECT pipeline_run_id, CAST(rk AS INTEGER) AS rank, parking_house_name, change, current_spaces, previous_spaces
FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_run_id ORDER BY abs(change) DESC, parking_house_name) AS rk
  FROM snapshot_changes WHERE change_type = 'changed'
) WHERE rk <= 5
