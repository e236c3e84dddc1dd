-- One row per message and field, with its text and whether that text is acceptable.
SELECT
    *,
    CASE field
    WHEN 'event_time' THEN coalesce(
        regexp_full_match(text, ' *\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                             || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))? *')
        AND try_cast(trim(text)[:10] AS DATE) >= DATE '0001-01-01', false)
    WHEN 'turbine_id' THEN coalesce(
        regexp_full_match(text, ' *[+-]?\d+ *') AND try_cast(text AS BIGINT) IS NOT NULL, false)
    ELSE text IS NULL OR lower(trim(text, ' ')) = 'nan' OR coalesce(
        regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(text AS DOUBLE)), false)
    END AS is_good
FROM (
    SELECT
        message_id,
        received_at,
        unnest(range(10)) AS field_no,
        unnest(['event_time', 'turbine_id', 'rotor_speed_rpm', 'wind_speed_mps', 'power_output_kw',
                'gearbox_oil_temp_c', 'generator_bearing_temp_c', 'vibration_level_mmps',
                'ambient_temp_c', 'humidity_pct']) AS field,
        unnest([event_time, turbine_id, rotor_speed_rpm, wind_speed_mps, power_output_kw,
                gearbox_oil_temp_c, generator_bearing_temp_c, vibration_level_mmps,
                ambient_temp_c, humidity_pct]) AS text
    FROM sensor_stream
)
