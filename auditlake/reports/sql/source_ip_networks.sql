-- The most specific known network of each source address.
-- DuckDB SQL, used to test the query.
WITH texts AS (
    SELECT source_ip AS text FROM audit_events UNION SELECT split_part(cidr, '/', 1) FROM ip_ranges
), numbers AS (
    SELECT text, list_reduce(string_split(text, '.')::BIGINT[], lambda a, b: a * 256 + b) AS number
    FROM texts
    WHERE CASE WHEN regexp_full_match(text, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})')
               THEN list_max(string_split(text, '.')::BIGINT[]) <= 255 END
), networks AS (
    SELECT ip_ranges.*, number AS base, try_cast(split_part(cidr, '/', 2) AS INTEGER) AS length
    FROM ip_ranges JOIN numbers ON text = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/([12]?\d|3[0-2])')
), addresses AS (
    SELECT source_ip, number, count(*) AS n_rows, count(DISTINCT principal) AS n_principals
    FROM audit_events LEFT JOIN numbers ON text = source_ip
    WHERE source_ip IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (source_ip)
       source_ip, number IS NOT NULL AS is_ipv4, cidr, network_name, category, n_rows, n_principals
FROM addresses LEFT JOIN networks ON xor(number, base) >> (32 - length) = 0
ORDER BY source_ip, length DESC, cidr
