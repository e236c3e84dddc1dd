-- The maintenance classes.
SELECT * FROM (VALUES
    (0, 'Normal (Healthy)'),
    (1, 'Maintenance Suggested'),
    (2, 'Immediate Maintenance Required')
) AS classes (label, label_name)
