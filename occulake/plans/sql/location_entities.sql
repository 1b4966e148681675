-- Location entity table from bronze (as of 2025-12-01).
WITH agg AS (
  SELECT lower(trim(location)) AS loc,
         min(trim(location)) AS location_name,
         avg(latitude_double) AS latitude, avg(longitude_double) AS longitude,
         count(*) AS total_readings,
         min(recorded_timestamp) AS first_observed_at, max(recorded_timestamp) AS last_observed_at,
         sum(has_valid_timestamp + has_valid_spaces + has_valid_coordinates) AS flags
  FROM bronze_readings
  WHERE lower(trim(location)) <> ''
  GROUP BY 1
), typed AS (
  SELECT *, md5(loc) AS location_key,
    CASE WHEN loc LIKE '%jernbanen%' THEN 'transport_hub' WHEN loc LIKE '%forum%' THEN 'city_center'
         WHEN loc LIKE '%sentrum%' THEN 'city_center' WHEN loc LIKE '%stasjon%' THEN 'transport_hub'
         WHEN loc LIKE '%park%' THEN 'recreational' ELSE 'residential' END AS location_category,
    CASE WHEN loc LIKE '%jernbanen%' OR loc LIKE '%forum%' OR loc LIKE '%sentrum%'
         THEN 'premium' ELSE 'standard' END AS pricing_tier,
    CAST(CASE WHEN loc LIKE '%jernbanen%' THEN 400 WHEN loc LIKE '%forum%' THEN 350
         WHEN loc LIKE '%sentrum%' THEN 350 WHEN loc LIKE '%park%' THEN 200 ELSE 250 END AS INTEGER)
         AS estimated_capacity,
    ((2 * flags * 100 + 3 * total_readings) // (6 * total_readings)) / 100.0 AS data_quality_score
  FROM agg
)
SELECT location_key, location_name, location_category, pricing_tier, estimated_capacity,
       latitude, longitude, total_readings, first_observed_at, last_observed_at,
       data_quality_score,
       CASE WHEN location_category = 'transport_hub' AND pricing_tier = 'premium' THEN 'high_traffic_premium'
            WHEN location_category = 'city_center' AND pricing_tier = 'premium' THEN 'urban_premium'
            WHEN location_category = 'residential' THEN 'neighborhood_standard'
            ELSE 'standard' END AS business_segment,
       CASE WHEN latitude BETWEEN 58.9 AND 59.0 AND longitude BETWEEN 5.7 AND 5.8
            THEN 'city_center' ELSE 'suburban' END AS geographic_zone,
       CASE WHEN last_observed_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 7 DAY THEN 'active'
            WHEN last_observed_at >= TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY THEN 'inactive_recent'
            ELSE 'inactive' END AS operational_status
FROM typed
WHERE data_quality_score >= 0.8 AND latitude BETWEEN 50 AND 75 AND longitude BETWEEN 0 AND 30
