SELECT
    *,
    count(*) OVER () / (count(DISTINCT maintenance_label) OVER ()
                        * count(*) OVER (PARTITION BY maintenance_label)) AS class_weight
FROM training_features
WHERE maintenance_label IN (0, 1, 2)
