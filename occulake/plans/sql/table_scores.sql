-- Overall score and grade per input table from completeness, freshness and uniqueness.
WITH j AS (
  SELECT c.table_name, c.completeness, c."rows", c.passed AS comp_pass, f.score AS freshness, f.status AS fresh_status,
         u.score AS uniqueness, u.status AS uniq_status,
         (c.completeness + f.score + u.score) / 3 AS overall_score
  FROM completeness c JOIN freshness f USING (table_name) JOIN uniqueness u USING (table_name)
  WHERE c.column_name = '*'
)
SELECT table_name, completeness, freshness, uniqueness, overall_score,
       CASE WHEN overall_score >= 0.9 THEN 'excellent' WHEN overall_score >= 0.8 THEN 'good'
            WHEN overall_score >= 0.7 THEN 'fair' ELSE 'poor' END AS grade,
       (SELECT avg(overall_score) FILTER (WHERE "rows" > 0) FROM j) AS schema_score,
       comp_pass, fresh_status, uniq_status
FROM j
