-- uses: replies
SELECT endpoint, kpi_code, kpi_year,
       count(*) FILTER (WHERE good) AS good_replies,
       count(*) FILTER (WHERE NOT good) AS bad_replies,
       coalesce(sum(len(elements)), 0)::BIGINT AS elements,
       make_timestamp(epoch_us(max(fetched_at) FILTER (WHERE good))) AS last_fetched_at
FROM replies GROUP BY ALL
