-- Location-days where peak readings exceed a fifth.
SELECT recorded_date, parking_location, total_readings, peak_hour_percentage
FROM legacy_daily WHERE peak_hour_percentage > 20
