-- The log files of one account. DuckDB SQL, used to test the query.
SELECT object_key,
       (len(string_split(object_key, '/')) - 4)::INTEGER AS depth,
       delivered_at,
       strlen(body) AS n_bytes
FROM log_files
WHERE starts_with(object_key, 'AuditLogs/000011110000/Trail/')
