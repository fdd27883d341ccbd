-- All metrics by lead (-1 for all) of the published forecasts ('new') and of the last known state ('old').
WITH sides AS (
    SELECT 'new' AS side, unnest([lead_hours, -1]) AS lead_hours, score, alarm FROM forecast_cases
    UNION ALL
    SELECT 'old', lead_hours, alarm_before, alarm FROM forecast_cases
), ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank,
        avg(alarm) OVER downwards AS precision_here
    FROM sides
    WINDOW upwards AS (PARTITION BY side, lead_hours ORDER BY round(score, 9)),
        downwards AS (PARTITION BY side, lead_hours ORDER BY round(score, 9) DESC)
), counted AS (
    SELECT side, lead_hours, count(*) AS cases, count(*) FILTER (alarm = 1) AS positives,
        count(*) FILTER (alarm = 1 AND score >= 0.5) AS tp, count(*) FILTER (alarm = 0 AND score >= 0.5) AS fp,
        positives - tp AS fn, cases - positives - fp AS tn,
        sum(mean_rank * alarm) AS rank_sum, coalesce(avg(precision_here) FILTER (alarm = 1), 0) AS average_precision
    FROM ranked
    GROUP BY side, lead_hours
)
SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
    coalesce(tp / nullif(positives, 0), 0) AS recall_score, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * positives * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (cases - positives), 0) AS roc_auc
FROM counted
