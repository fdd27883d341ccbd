SELECT lead_hours, tp, fp, fn, tn, precision_score, recall_score, f1, mcc
FROM forecast_metrics
WHERE side = 'new' AND lead_hours >= 0
