-- The longest silence between deliveries per account and region.
-- DuckDB SQL, used to test the query.
WITH files AS (
    SELECT split_part(object_key, '/', 2) AS account_id,
           split_part(object_key, '/', 4) AS region,
           delivered_at
    FROM log_files
    WHERE regexp_matches(object_key, '^AuditLogs/[0-9]{12}/Trail/[^/]+/')
), gaps AS (
    SELECT *, lag(delivered_at) OVER (PARTITION BY account_id, region ORDER BY delivered_at) AS since
    FROM (SELECT DISTINCT * FROM files)
), longest AS (
    SELECT DISTINCT ON (account_id, region)
           account_id, region, since AS gap_start, delivered_at AS gap_end,
           count(*) FILTER (delivered_at > since + INTERVAL 1 HOUR)
               OVER (PARTITION BY account_id, region) AS n_long_gaps
    FROM gaps
    WHERE since IS NOT NULL
    ORDER BY account_id, region, epoch_us(delivered_at) - epoch_us(since) DESC, since
)
SELECT account_id, region, count(*) AS n_files, max(delivered_at) AS last_delivery,
       gap_start, gap_end, coalesce(n_long_gaps, 0) AS n_long_gaps
FROM files LEFT JOIN longest USING (account_id, region)
GROUP BY account_id, region, gap_start, gap_end, n_long_gaps
