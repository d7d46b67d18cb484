-- standalone: with one key per account id no key is shared, so no rows
SELECT CAST(NULL AS BIGINT) AS account_key, CAST(NULL AS VARCHAR) AS account_id, CAST(NULL AS BIGINT) AS ids_sharing_key
WHERE false
