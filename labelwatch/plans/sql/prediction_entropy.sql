WITH o AS (SELECT row_number() OVER () AS rid, * FROM model_outputs),
v AS (SELECT * FROM o WHERE error IS NULL AND probs IS NOT NULL AND len(probs) > 0
        AND list_bool_and(list_transform(probs, lambda x: isfinite(x)))),
e AS (SELECT rid, request_id, batch_id, i AS class_id, probs[i + 1] AS p
      FROM (SELECT rid, request_id, batch_id, probs, unnest(range(len(probs))) AS i FROM v)),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY p DESC, class_id DESC) AS rk FROM e)
SELECT r.request_id, r.batch_id, CAST(r.class_id AS INTEGER) AS top1_class,
       (SELECT coalesce(sum(CASE WHEN p > 0 THEN -p * ln(p) ELSE 0 END), 0) FROM e WHERE e.rid = r.rid) AS entropy
FROM r WHERE rk = 1
