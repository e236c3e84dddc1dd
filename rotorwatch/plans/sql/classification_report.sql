WITH inspected AS (SELECT * FROM decided_scores WHERE inspected_label IN (0, 1, 2)),
counts AS (
    SELECT
        label,
        (SELECT count(*) FROM inspected WHERE inspected_label = label) AS support,
        (SELECT count(*) FROM inspected WHERE likeliest = label) AS predicted,
        (SELECT count(*) FROM inspected WHERE likeliest = label AND inspected_label = label) AS hits
    FROM class_names
),
classes AS (
    SELECT
        label::VARCHAR AS line,
        support,
        if(predicted = 0, 0, hits / predicted) AS precision_score,
        if(support = 0, 0, hits / support) AS recall_score,
        if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
    FROM counts
)
SELECT
    *,
    (SELECT coalesce(avg((likeliest = inspected_label)::INTEGER), 0) FROM inspected) AS accuracy
FROM (
    SELECT * FROM classes
    UNION ALL
    SELECT 'macro', sum(support)::BIGINT, avg(COLUMNS('_score')) FROM classes
    UNION ALL
    SELECT
        'weighted',
        sum(support)::BIGINT,
        sum(COLUMNS('_score') * support) / greatest(sum(support), 1)
    FROM classes
)
