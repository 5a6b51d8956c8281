WITH req_text AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN TRY(decode(value)) END AS t
  FROM request_messages
), req_json AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN CAST(t AS JSON) END AS j FROM req_text
), req_reason AS (
  SELECT *,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN t IS NULL THEN 'invalid_utf8'
         WHEN j IS NULL THEN 'invalid_json'
         WHEN json_type(j) <> 'ARRAY' THEN 'not_array'
         WHEN json_array_length(j) < 2 THEN 'short_array'
         WHEN json_type(j, '$[1]') <> 'VARCHAR' THEN 'bad_path' END AS reason
  FROM req_json
), req AS (
  SELECT topic, topic_partition, msg_offset, msg_ts, value, reason,
         CASE WHEN reason IS NULL AND json_type(j, '$[0]') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$[0]') AS BIGINT) END AS request_id,
         CASE WHEN reason IS NULL THEN json_extract_string(j, '$[1]') END AS path
  FROM req_reason
), u AS (SELECT * FROM req WHERE reason IS NULL)
SELECT request_id, count(*) AS n_messages, count(DISTINCT path) AS n_distinct_paths,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM u WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) >= 2
