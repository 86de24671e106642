WITH documents AS (
    SELECT *, if(json_valid(content), content, 'null') AS document, json_type(document) = 'OBJECT' AS readable
    FROM raw_files
), counts AS (
    SELECT file_id, count(*) AS payloads, sum(list_min(lengths))::BIGINT AS day_rows FROM raw_payloads GROUP BY ALL
)
SELECT file_id, run_folder,
       CASE WHEN NOT readable THEN 'unreadable' WHEN payloads IS NULL THEN 'empty' ELSE 'ok' END AS state,
       coalesce(payloads, 0) AS n_payloads, coalesce(day_rows, 0) AS n_rows,
       if(readable, (document ->> '$.run_date') IS DISTINCT FROM run_folder::VARCHAR, NULL) AS wrong_run_date,
       nullif(min(file_id) OVER (PARTITION BY run_folder, content), file_id) AS copy_of
FROM documents LEFT JOIN counts USING (file_id)
