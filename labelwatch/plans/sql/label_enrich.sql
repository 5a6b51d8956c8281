WITH lm_lines AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS x FROM label_map_text
), lm_marked AS (
  SELECT line_no, x,
         max(CASE WHEN regexp_full_match(x, 'entry\s*\{') THEN line_no END)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         max(CASE WHEN x = '}' THEN line_no END)
           OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e
  FROM lm_lines
), lm_entries AS (
  SELECT s AS entry_id,
         max(TRY_CAST(CASE WHEN regexp_full_match(x, 'target_class\s*:\s*[+-]?[0-9]+')
                      THEN regexp_extract(x, '^target_class\s*:\s*([+-]?[0-9]+)$', 1) END AS INTEGER)) AS class_id,
         max(CASE WHEN regexp_full_match(x, 'target_class_string\s*:\s*".*"')
                  THEN regexp_extract(x, '^target_class_string\s*:\s*"(.*)"$', 1) END) AS label_name
  FROM lm_marked WHERE s IS NOT NULL AND (e IS NULL OR s > e)
  GROUP BY s
), lm AS (SELECT class_id, label_name FROM lm_entries)
SELECT p.request_id, p.batch_id, p.prediction, p.score, lm.label_name
FROM prediction_history p LEFT JOIN lm ON p.prediction = CAST(lm.class_id AS VARCHAR)
