-- approx_heavy_hitter_accounts: appended to star_views.sql
, per_account AS (SELECT account_id, count(*) AS appearances FROM roles GROUP BY account_id)
SELECT account_id, CAST(appearances AS DOUBLE) AS est_appearances FROM per_account
WHERE appearances >= 0.01 * (SELECT count(*) FROM v)
