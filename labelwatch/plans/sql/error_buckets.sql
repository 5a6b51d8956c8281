WITH o AS (SELECT row_number() OVER () AS rid, * FROM model_outputs),
v AS (SELECT * FROM o WHERE error IS NULL AND probs IS NOT NULL AND len(probs) > 0
        AND list_bool_and(list_transform(probs, lambda x: isfinite(x)))),
e AS (SELECT rid, request_id, batch_id, i AS class_id, probs[i + 1] AS p
      FROM (SELECT rid, request_id, batch_id, probs, unnest(range(len(probs))) AS i FROM v)),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY p DESC, class_id DESC) AS rk FROM e)
SELECT o.request_id, o.batch_id, coalesce(CAST(r.class_id AS VARCHAR), 'tf_error') AS prediction,
       coalesce(100 * r.p, 0.0) AS score, CASE WHEN r.rid IS NULL THEN 'tf_error' END AS error
FROM o LEFT JOIN r ON r.rid = o.rid AND r.rk = 1
