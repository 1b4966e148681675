-- Occupied spaces, share free, validity, coordinates and status per snapshot row.
SELECT parking_house_name, pipeline_run_id, available_spaces, total_spaces,
       total_spaces - available_spaces AS occupied_spaces,
       CASE WHEN total_spaces > 0 THEN CAST(available_spaces AS DOUBLE) * 100 / total_spaces ELSE 0.0 END
         AS occupancy_percentage,
       CASE WHEN available_spaces >= 0 AND total_spaces > 0 AND available_spaces <= total_spaces
            THEN 'valid' ELSE 'invalid' END AS data_quality_status,
       trim(list_extract(string_split(location, ','), 1)) AS latitude,
       trim(list_extract(string_split(location, ','), 2)) AS longitude,
       CASE WHEN available_spaces = 0 THEN 'full' WHEN available_spaces * 10 <= total_spaces THEN 'almost_full'
            WHEN available_spaces * 2 <= total_spaces THEN 'moderate' ELSE 'available' END AS availability_status
FROM availability_snapshots
