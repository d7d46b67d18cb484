-- scorecard_threshold_curve: appended to star_views.sql
, joined AS (SELECT s.is_fraud, r.signal_count, r.risk_score FROM scored s JOIN risk_dim r USING (risk_signal_key))
, cuts AS (
    SELECT 'signal_count' AS cut_kind, c AS cut FROM range(0, 5) t(c)
    UNION ALL
    SELECT DISTINCT 'risk_score', risk_score FROM risk_dim)
, curve AS (
    SELECT cut_kind, CAST(cut AS INTEGER) AS cut,
           (SELECT count(*) FROM joined j WHERE CASE WHEN cut_kind = 'signal_count' THEN j.signal_count ELSE j.risk_score END >= cuts.cut) AS flagged,
           (SELECT count(*) FROM joined j WHERE j.is_fraud AND CASE WHEN cut_kind = 'signal_count' THEN j.signal_count ELSE j.risk_score END >= cuts.cut) AS true_positives,
           (SELECT count(*) FROM joined j WHERE j.is_fraud) AS frauds
    FROM cuts)
SELECT cut_kind, cut, flagged, true_positives, CAST((20000 * (true_positives) + (frauds)) // NULLIF(2 * (frauds), 0) AS DOUBLE) / 100 AS recall_pct, CAST((20000 * (true_positives) + (flagged)) // NULLIF(2 * (flagged), 0) AS DOUBLE) / 100 AS precision_pct
FROM curve
