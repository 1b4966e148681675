-- Source-named feed export conformed to canonical reading columns.
WITH p AS (
  SELECT dato, klokkeslett, sted,
    CASE WHEN regexp_matches(dato, '^\d{2}\.\d{2}\.\d{4}$') AND regexp_matches(klokkeslett, '^\d{2}:\d{2}$')
         THEN try_strptime(dato || ' ' || klokkeslett, '%d.%m.%Y %H:%M') END AS ts,
    CASE WHEN regexp_matches(latitude, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(longitude, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(longitude AS DOUBLE) END AS lon,
    coalesce(CASE WHEN regexp_matches(trim(antall_ledige_plasser), '^[+-]?\d+$')
                  THEN TRY_CAST(trim(antall_ledige_plasser) AS INTEGER) END, 0) AS spaces
  FROM landed_feed
)
SELECT dato AS "date", klokkeslett AS "time", sted AS location, lat AS latitude, lon AS longitude,
       spaces AS available_spaces, ts AS "timestamp", 'landed_feed' AS data_source,
       sted || '_' || strftime(ts, '%Y%m%d_%H%M') AS merge_key, CAST(ts AS DATE) AS partition_date
FROM p
