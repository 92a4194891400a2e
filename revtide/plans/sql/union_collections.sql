-- Rows changed after 2025-03-15 UTC as one tagged change set.
SELECT appid, dbname, collection AS table_name, id, last_update,
       json_merge_patch(coalesce(doc, '{}'), json_object('id', id, 'last_update',
                        strftime(timezone('UTC', last_update), '%Y-%m-%dT%H:%M:%S.%fZ'))) AS record
FROM app_rows WHERE last_update > TIMESTAMPTZ '2025-03-15 00:00:00+00'
