-- uses: attempts
SELECT date_trunc('hour', posted_at) AS hour_start, count(*) AS attempts,
       count(*) FILTER (WHERE NOT accepted) AS failures,
       count(*) FILTER (WHERE status IS NULL) AS no_replies,
       failures / count(*) AS failure_rate
FROM attempts GROUP BY hour_start
