WITH o AS (SELECT row_number() OVER () AS rid, * FROM model_outputs),
v AS (SELECT * FROM o WHERE error IS NULL AND probs IS NOT NULL AND len(probs) > 0
        AND list_bool_and(list_transform(probs, lambda x: isfinite(x)))),
e AS (SELECT rid, request_id, batch_id, i AS class_id, probs[i + 1] AS p
      FROM (SELECT rid, request_id, batch_id, probs, unnest(range(len(probs))) AS i FROM v)),
r AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY p DESC, class_id DESC) AS rk FROM e)
SELECT a.request_id, a.batch_id, CAST(a.class_id AS INTEGER) AS top1_class, a.p AS top1_prob, b.p AS top2_prob, a.p - b.p AS margin
FROM r a JOIN r b ON a.rid = b.rid AND a.rk = 1 AND b.rk = 2
