SELECT file_id, missing_columns = '' AS accepted, missing_columns, has_label, data_lines
FROM (
    SELECT
        *,
        coalesce(array_to_string([name FOR name IN required IF NOT list_contains(header, name)],
                                 ','), '') AS missing_columns,
        list_contains(header, 'maintenance_label') AS has_label
    FROM (
        SELECT
            file_id,
            ['turbine_id'] || (SELECT list(sensor ORDER BY sensor_no) FROM sensor_limits)
                AS required,
            coalesce(any_value(fields) FILTER (line_no = 1), []) AS header,
            count(*) FILTER (line_no > 1 AND content != '') AS data_lines
        FROM split_lines
        GROUP BY file_id
    )
)
