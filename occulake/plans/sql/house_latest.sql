-- Newest fetched row per house.
SELECT parking_house_name, location, available_spaces, total_spaces, last_updated, ingestion_timestamp,
       pipeline_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY parking_house_name
                                   ORDER BY ingestion_timestamp DESC, pipeline_run_id DESC) AS rn
      FROM availability_snapshots) WHERE rn = 1
