WITH scored_files AS (SELECT path, content FROM image_files), x_bits AS (
  SELECT f.path, j,
         CAST(('0x' || substr(hex(f.content), 8*j+7, 2) || substr(hex(f.content), 8*j+5, 2)
               || substr(hex(f.content), 8*j+3, 2) || substr(hex(f.content), 8*j+1, 2)) AS BIGINT) AS b
  FROM scored_files f, range(64) r(j)
  WHERE octet_length(f.content) = 256
), x_vals AS (
  SELECT path, j, (b >> 23) & 255 AS ex,
         (1 - 2 * (b >> 31)) * CASE WHEN ((b >> 23) & 255) = 0 THEN (b & 8388607) * pow(2.0, -149)
                                    ELSE (8388608 + (b & 8388607)) * pow(2.0, ((b >> 23) & 255) - 150) END AS x
  FROM x_bits
), x_ok AS (
  SELECT path FROM x_vals GROUP BY path HAVING max(ex) < 255
), logits AS (
  SELECT v.path, c, sum(v.x * (((31*c + 17*v.j) % 23) - 11) / 4.0) AS z
  FROM x_vals v JOIN x_ok USING (path), range(10) w(c) GROUP BY v.path, c
), probs AS (
  SELECT path, c, exp(z) / sum(exp(z)) OVER (PARTITION BY path) AS p FROM logits
), best AS (
  SELECT path, CAST(c AS VARCHAR) AS prediction, 100 * p AS score
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY p DESC, c DESC) AS r FROM probs) WHERE r = 1
), file_scores AS (
  SELECT f.path, coalesce(b.prediction, 'tf_error') AS prediction, coalesce(b.score, 0.0) AS score
  FROM scored_files f LEFT JOIN best b USING (path)
)
SELECT path, prediction, score FROM file_scores
