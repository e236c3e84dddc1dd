SELECT
    method,
    count(assigned) AS scores,
    count(*) FILTER (assigned > 0 AND inspected_label > 0) AS caught,
    count(*) FILTER (assigned = 0 AND inspected_label > 0) AS missed,
    count(*) FILTER (assigned > 0 AND inspected_label = 0) AS false_alarms,
    count(*) FILTER (assigned < 2 AND inspected_label = 2) AS urgent_missed,
    caught / greatest(caught + false_alarms, 1) AS alert_precision,
    caught / greatest(caught + missed, 1) AS fault_recall
FROM (VALUES ('cascade'), ('likeliest')) AS methods (method)
LEFT JOIN (
    SELECT
        inspected_label,
        unnest(['cascade', 'likeliest']) AS method,
        unnest([decision, likeliest]) AS assigned
    FROM decided_scores
    WHERE inspected_label IN (0, 1, 2)
) USING (method)
GROUP BY method
