-- find_compromise_points: appended to star_views.sql
, victims AS (SELECT orig_account_id AS payer, min(step) AS first_fraud FROM v WHERE is_fraud GROUP BY payer),
exposed AS (
    SELECT DISTINCT dest_account_id AS merchant_id, orig_account_id AS payer, first_fraud
    FROM v LEFT JOIN victims ON payer = orig_account_id
    WHERE is_revenue_bearing AND dest_account_id LIKE 'M%' AND (first_fraud IS NULL OR step < first_fraud)
)
SELECT merchant_id, count(*) AS exposed_payers, count(first_fraud) AS later_victims,
       CAST((200 * 100 * count(first_fraud) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS victim_rate_pct,
       count(*) * (SELECT count(first_fraud) / count(*) FROM exposed) AS expected_victims
FROM exposed GROUP BY merchant_id
