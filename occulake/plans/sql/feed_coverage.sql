-- Live availability feed coverage.
SELECT count(*) AS records, count(DISTINCT parking_house_name) AS houses,
       count(DISTINCT CAST(timezone('UTC', ingestion_timestamp) AS DATE)) AS days,
       min(ingestion_timestamp) AS first_fetch, max(ingestion_timestamp) AS last_fetch
FROM availability_snapshots
