-- How far back each digest's chain is unbroken. DuckDB SQL, used to test the query.
WITH RECURSIVE digests AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS digest FROM digest_files
), links AS (
    SELECT this.digest_key,
           previous.digest_key AS previous_key,
           CASE WHEN json_type(this.digest) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(this.digest, '$.previousDigestObject') IS DISTINCT FROM 'VARCHAR'
                    THEN 'start'
                WHEN previous.digest_key IS NULL THEN 'missing'
                WHEN lower(this.digest ->> '$.previousDigestHashValue') = sha256(previous.body)
                    THEN 'ok'
                ELSE 'mismatch' END AS link
    FROM digests this
    LEFT JOIN digests previous ON previous.digest_key = (this.digest ->> '$.previousDigestObject')
), chains AS (
    SELECT digest_key, link, digest_key AS anchor_key, 0 AS depth, link = 'start' AS intact
    FROM links WHERE link <> 'ok'
    UNION ALL
    SELECT links.digest_key, links.link, anchor_key, depth + 1, intact
    FROM links JOIN chains ON links.previous_key = chains.digest_key
    WHERE links.link = 'ok'
)
SELECT * FROM chains
