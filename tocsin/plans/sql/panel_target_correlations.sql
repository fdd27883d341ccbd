WITH correlations AS (
    SELECT feature, round(corr(value, alarm), 9) AS r
    FROM panel_feature_values
    GROUP BY feature
    HAVING min(value) < max(value) AND min(alarm) < max(alarm)
)
SELECT 'top' AS side, (row_number() OVER (ORDER BY r DESC, feature))::INT AS place, * FROM correlations
QUALIFY place <= 10
UNION ALL
SELECT 'bottom', (row_number() OVER (ORDER BY r, feature))::INT AS place, * FROM correlations
QUALIFY place <= 5
