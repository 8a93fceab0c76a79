-- The records of two loads, by service. DuckDB SQL, used to test the query.
WITH records AS (
    SELECT *, line::JSON AS record FROM flat_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT CASE WHEN written_at < '2024-04-03' THEN 1 ELSE 2 END AS load_no,
       CASE WHEN json_type(record, '$.eventSource') = 'VARCHAR'
            THEN record ->> '$.eventSource' END AS event_source,
       count(*) AS n_rows,
       count(*) FILTER (json_type(record, '$.tlsDetails.tlsVersion') = 'VARCHAR') AS n_tls,
       count(*) FILTER (json_extract(record, '$.legacyRoute')::VARCHAR = 'true') AS n_legacy
FROM records
GROUP BY load_no, event_source
