-- Table scores without the per-metric verdicts.
SELECT table_name, completeness, freshness, uniqueness, overall_score, grade, schema_score FROM table_scores
