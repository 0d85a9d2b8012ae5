-- uses: attempts
WITH in_turn AS (
    SELECT *, epoch_us(posted_at) - lag(epoch_us(posted_at)) OVER run AS micros_since,
           count_if(accepted) OVER run AS successes
    FROM attempts WINDOW run AS (PARTITION BY run_id ORDER BY posted_at, attempt_id)
), outages AS (
    SELECT *, count_if(NOT accepted) OVER (PARTITION BY run_id, successes) AS outage FROM in_turn
)
SELECT run_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS attempts,
       count(*) FILTER (WHERE NOT accepted) AS failures, count(DISTINCT doncode) AS entities,
       count(*) FILTER (WHERE micros_since < 500000) AS too_fast,
       max(outage)::BIGINT AS longest_outage
FROM outages GROUP BY run_id
