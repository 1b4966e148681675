-- Ingestion log totals, formats and triggered pipelines.
SELECT 'total_files' AS measure, CAST(NULL AS VARCHAR) AS value, count(*) AS count FROM ingest_log
UNION ALL SELECT 'successful_ingestions', NULL, count(*) FILTER (WHERE coalesce(result.success, false)) FROM ingest_log
UNION ALL SELECT 'failed_ingestions', NULL, count(*) FILTER (WHERE NOT coalesce(result.success, false)) FROM ingest_log
UNION ALL SELECT 'format', coalesce(file_info.detected_format, 'unknown'), count(*) FROM ingest_log GROUP BY 2
UNION ALL SELECT 'pipeline_triggered', result.processing.pipeline, count(*) FROM ingest_log
          WHERE coalesce(result.processing.triggered, false) GROUP BY 2
