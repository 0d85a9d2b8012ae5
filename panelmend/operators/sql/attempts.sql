-- Every attempt to publish, once.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(posted_at)) AS posted_at),
       status IS NOT DISTINCT FROM 200 AS accepted
FROM post_attempts
