WITH calls AS (
    SELECT * FROM (
        SELECT * FROM audit_events
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at) = 1
    ) WHERE error_code IS NULL AND principal IS NOT NULL
), two AS (
    SELECT s.event_id, s.principal, s.event_time, c.event_id AS id2, c.event_time AS at2
    FROM calls s LEFT JOIN calls c
      ON c.principal = s.principal AND c.event_name = 'AttachUserPolicy'
     AND (c.event_time, c.event_id) > (s.event_time, s.event_id)
     AND c.event_time <= s.event_time + INTERVAL 3600 SECOND
    WHERE s.event_name = 'CreateUser'
    QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY c.event_time, c.event_id) = 1
)
SELECT s.event_id AS start_event_id, s.principal, s.event_time AS started_at,
       1 + CAST(id2 IS NOT NULL AS INT) + CAST(c.event_id IS NOT NULL AS INT) AS n_steps,
       coalesce(c.event_id, id2, s.event_id) AS last_event_id,
       coalesce(c.event_time, at2, s.event_time) AS last_at,
       c.event_id IS NOT NULL AS complete
FROM two s LEFT JOIN calls c
  ON c.principal = s.principal AND c.event_name = 'CreateAccessKey' AND id2 IS NOT NULL
 AND (c.event_time, c.event_id) > (at2, id2)
 AND c.event_time <= s.event_time + INTERVAL 3600 SECOND
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY c.event_time, c.event_id) = 1
