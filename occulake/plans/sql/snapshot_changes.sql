-- New, removed and changed houses of each round against the round before.
WITH s AS (
  SELECT a.parking_house_name, a.available_spaces, r.rn
  FROM availability_snapshots a JOIN snapshot_rounds r USING (pipeline_run_id)
), j AS (
  SELECT coalesce(c.rn, p.rn) AS rn, coalesce(c.parking_house_name, p.parking_house_name) AS h,
         c.available_spaces AS current_spaces, p.available_spaces AS previous_spaces,
         c.rn IS NOT NULL AS in_cur, p.rn IS NOT NULL AS in_prev
  FROM s c FULL OUTER JOIN (SELECT rn + 1 AS rn, parking_house_name, available_spaces FROM s) p
    ON c.rn = p.rn AND c.parking_house_name = p.parking_house_name
), k AS (
  SELECT *, CASE WHEN NOT in_prev THEN 'new' WHEN NOT in_cur THEN 'removed'
                 WHEN current_spaces IS NOT NULL AND previous_spaces IS NOT NULL
                      AND current_spaces <> previous_spaces THEN 'changed' END AS change_type
  FROM j
)
SELECT r.pipeline_run_id, pr.pipeline_run_id AS previous_run_id, k.h AS parking_house_name, k.change_type,
       k.current_spaces, k.previous_spaces,
       CASE WHEN k.change_type = 'changed' THEN k.current_spaces - k.previous_spaces END AS change
FROM k JOIN snapshot_rounds r ON r.rn = k.rn LEFT JOIN snapshot_rounds pr ON pr.rn = k.rn - 1
WHERE k.change_type IS NOT NULL
