WITH cells AS (
    SELECT
        line.file_id,
        line.line_no,
        [trim(line.fields[list_position(header.fields, name)], ' ') FOR name IN wanted] AS cell
    FROM split_lines AS line
    JOIN (
        SELECT
            *,
            ['turbine_id'] || (SELECT list(sensor ORDER BY sensor_no) FROM sensor_limits)
                || ['maintenance_label'] AS wanted
        FROM split_lines
        WHERE line_no = 1
    ) AS header USING (file_id)
    WHERE line.line_no > 1
        AND list_has_all(header.fields, wanted[:9])
        AND len(line.fields) = len(header.fields)
)
SELECT
    file_id,
    line_no,
    try_cast(cell[1] AS BIGINT) AS turbine_id,
    nullif(try_cast(cell[2] AS DOUBLE), 'nan'::DOUBLE) AS rotor_speed_rpm,
    nullif(try_cast(cell[3] AS DOUBLE), 'nan'::DOUBLE) AS wind_speed_mps,
    nullif(try_cast(cell[4] AS DOUBLE), 'nan'::DOUBLE) AS power_output_kw,
    nullif(try_cast(cell[5] AS DOUBLE), 'nan'::DOUBLE) AS gearbox_oil_temp_c,
    nullif(try_cast(cell[6] AS DOUBLE), 'nan'::DOUBLE) AS generator_bearing_temp_c,
    nullif(try_cast(cell[7] AS DOUBLE), 'nan'::DOUBLE) AS vibration_level_mmps,
    nullif(try_cast(cell[8] AS DOUBLE), 'nan'::DOUBLE) AS ambient_temp_c,
    nullif(try_cast(cell[9] AS DOUBLE), 'nan'::DOUBLE) AS humidity_pct,
    try_cast(cell[10] AS INTEGER) AS maintenance_label
FROM cells
WHERE regexp_full_match(cell[1], '[+-]?\d+') AND turbine_id IS NOT NULL
    AND list_bool_and([
        lower(text) IN ('', 'nan') OR coalesce(
            regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(text AS DOUBLE)), false)
        FOR text IN cell[2:9]
    ])
    AND (coalesce(cell[10], '') = ''
         OR regexp_full_match(cell[10], '[+-]?\d+') AND maintenance_label IS NOT NULL)
