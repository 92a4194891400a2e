-- Requested keys split into local and replicated.
SELECT appid, dbname, session_id, key,
       CASE WHEN starts_with(key, '_local/') THEN 'local' ELSE 'replicated' END AS kind,
       CASE WHEN starts_with(key, '_local/') THEN substr(key, 8) END AS local_id
FROM all_docs_requests
