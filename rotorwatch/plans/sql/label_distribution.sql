SELECT
    dataset,
    maintenance_label,
    coalesce(any_value(label_name), 'Inconnu') AS label_name,
    count(*) AS label_rows,
    100e0 * label_rows / sum(label_rows) OVER (PARTITION BY dataset) AS share_pct
FROM (
    SELECT 'train' AS dataset, maintenance_label FROM train_readings
    UNION ALL
    SELECT 'test', maintenance_label FROM test_readings
)
LEFT JOIN class_names ON label = maintenance_label
GROUP BY dataset, maintenance_label
QUALIFY maintenance_label IS NOT NULL
ORDER BY dataset, maintenance_label
