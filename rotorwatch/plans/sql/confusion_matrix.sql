SELECT
    label AS true_label,
    label_name,
    count(*) FILTER (likeliest = 0) AS predicted_0,
    count(*) FILTER (likeliest = 1) AS predicted_1,
    count(*) FILTER (likeliest = 2) AS predicted_2
FROM class_names
LEFT JOIN decided_scores ON inspected_label = label
GROUP BY label, label_name
