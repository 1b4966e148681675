-- Gated raw readings (repeats kept) with the cleaned location.
SELECT *, lower(trim(location)) AS loc FROM typed_readings
WHERE has_valid_timestamp = 1 AND has_valid_spaces = 1 AND location IS NOT NULL
