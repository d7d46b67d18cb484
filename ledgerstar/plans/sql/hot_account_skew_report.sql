-- hot_account_skew_report: appended to star_views.sql
, per_account AS (
    SELECT account_id, CAST(sum(sent) + sum(received) AS BIGINT) AS appearances,
           CAST(sum(sent) AS BIGINT) AS as_originator, CAST(sum(received) AS BIGINT) AS as_destination
    FROM roles GROUP BY account_id)
, ranked AS (SELECT *, CAST(rank() OVER (ORDER BY appearances DESC) AS INTEGER) AS appearance_rank FROM per_account)
SELECT account_id, appearances, as_originator, as_destination,
       CAST((2000000 * (appearances) + ((SELECT count(*) FROM v))) // NULLIF(2 * ((SELECT count(*) FROM v)), 0) AS DOUBLE) / 10000 AS share_pct, appearance_rank
FROM ranked WHERE appearance_rank <= 20
