SELECT lead_hours, n.cases, n.f1 AS new_f1, n.roc_auc AS new_roc_auc, n.mcc AS new_mcc,
    o.f1 AS old_f1, o.roc_auc AS old_roc_auc, o.mcc AS old_mcc,
    coalesce(round(n.f1, 9) > round(o.f1, 9) AND round(n.roc_auc, 9) > round(o.roc_auc, 9)
        AND round(n.mcc, 9) > round(o.mcc, 9), false) AS promote
FROM forecast_metrics AS n JOIN forecast_metrics AS o USING (lead_hours)
WHERE n.side = 'new' AND o.side = 'old'
