-- Each stored or listed log file against the hashes in the digests.
-- DuckDB SQL, used to test the query.
WITH digests AS (
    SELECT digest_key, CASE WHEN json_valid(body) THEN body::JSON END AS digest FROM digest_files
), elements AS (
    SELECT digest_key, unnest(json_extract(digest, '$.logFiles[*]')) AS listing FROM digests
), listings AS (
    SELECT digest_key, listing ->> '$.object' AS object_key, listing ->> '$.hashValue' AS claimed
    FROM elements
    WHERE json_type(listing, '$.object') = 'VARCHAR' AND json_type(listing, '$.hashValue') = 'VARCHAR'
)
SELECT object_key,
       CASE WHEN count(delivered_at) = 0 THEN 'deleted'
            WHEN count(digest_key) = 0 THEN 'unlisted'
            WHEN count(body) = 0 THEN 'unreadable'
            WHEN bool_or(lower(claimed) <> sha256(body)) THEN 'modified'
            ELSE 'valid' END AS status,
       count(DISTINCT digest_key) AS n_digests
FROM log_files FULL JOIN listings USING (object_key)
WHERE digest_key IS NOT NULL OR regexp_matches(object_key, '^AuditLogs/[0-9]{12}/Trail/')
GROUP BY object_key
