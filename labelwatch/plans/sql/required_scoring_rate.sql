WITH arrivals AS (
  SELECT msg_ts::DATE AS day, epoch_us(msg_ts) AS us, count(*) AS n FROM request_messages GROUP BY ALL
), counted AS (
  SELECT day, us, n, sum(n) OVER (PARTITION BY day ORDER BY us) AS total FROM arrivals
)
SELECT s.day, (SELECT sum(n) FROM arrivals a WHERE a.day = s.day)::BIGINT AS n_requests,
       max((t.total - s.total + s.n) / ((t.us - s.us) / 1e6 + 60)) AS required_rate
FROM counted s JOIN counted t ON s.day = t.day AND s.us <= t.us
GROUP BY s.day
