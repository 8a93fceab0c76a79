-- The flat key of each log file, and the files that share it.
-- DuckDB SQL, used to test the query.
SELECT object_key,
       'flatfiles/' || replace(object_key, '/', '') AS flat_key,
       (count(*) OVER same_name)::INTEGER AS n_sharing,
       row_number() OVER (same_name ORDER BY delivered_at DESC, object_key DESC) = 1 AS is_last
FROM log_files
WINDOW same_name AS (PARTITION BY replace(object_key, '/', ''))
