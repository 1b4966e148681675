-- Critical/warning per table score, plus one warning per failed metric.
SELECT table_name, '*' AS metric, 'critical' AS severity FROM table_scores WHERE overall_score < 0.7
UNION ALL SELECT table_name, '*', 'warning' FROM table_scores WHERE overall_score >= 0.7 AND overall_score < 0.8
UNION ALL SELECT table_name, 'completeness', 'warning' FROM table_scores WHERE NOT comp_pass
UNION ALL SELECT table_name, 'freshness', 'warning' FROM table_scores WHERE fresh_status = 'fail'
UNION ALL SELECT table_name, 'uniqueness', 'warning' FROM table_scores WHERE uniq_status = 'fail'
