-- find_fraud_rings: appended to star_views.sql, with everything that an account reaches, whatever the length of the way
, links AS (
    SELECT orig_account_id AS a, dest_account_id AS b FROM v WHERE is_fraud
    UNION SELECT dest_account_id, orig_account_id FROM v WHERE is_fraud
),
rings AS (
    SELECT account_id, min(other) AS ring_id FROM (
        WITH RECURSIVE reached AS (
            SELECT a AS account_id, a AS other FROM links
            UNION SELECT r.account_id, l.b FROM reached r JOIN links l ON l.a = r.other
        ) SELECT * FROM reached
    ) GROUP BY account_id
)
SELECT account_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_accounts, t.n AS ring_transactions, t.amount AS ring_amount
FROM rings JOIN (
    SELECT ring_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
    FROM v JOIN rings ON account_id = orig_account_id WHERE is_fraud GROUP BY ring_id
) t USING (ring_id)
