SELECT lead_hours, cases, positives, roc_auc, average_precision FROM forecast_metrics WHERE side = 'new'
