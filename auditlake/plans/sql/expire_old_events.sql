WITH holds AS (
    SELECT event_id FROM triage_labels WHERE suspicious IS NOT NULL
    GROUP BY event_id HAVING arg_max(suspicious, (labelled_at, label_id))
), placed AS (
    SELECT account_id, event_time, event_time < TIMESTAMP '2024-03-11 12:00:00' AS is_old,
           NOT is_old OR event_id IN (SELECT event_id FROM holds) AS is_kept
    FROM audit_events
)
SELECT account_id, CAST(event_time AS DATE) AS event_day,
       count(*) FILTER (is_kept) AS n_kept,
       count(*) FILTER (is_kept AND is_old) AS n_held,
       count(*) FILTER (NOT is_kept) AS n_archived,
       min(event_time) FILTER (is_kept) AS first_kept
FROM placed
GROUP BY 1, 2
