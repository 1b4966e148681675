-- Legacy location dimension: distinct (location, capacity), dense key by location, nulls last.
SELECT CAST(row_number() OVER (ORDER BY location NULLS LAST, total_capacity) AS BIGINT) AS location_key,
       location AS location_name, total_capacity AS max_capacity, 'Street' AS location_category,
       CASE WHEN total_capacity >= 150 THEN 'Large' WHEN total_capacity >= 75 THEN 'Medium' ELSE 'Small' END
         AS capacity_category,
       'Economy' AS pricing_tier
FROM (SELECT DISTINCT location, total_capacity FROM legacy_base)
