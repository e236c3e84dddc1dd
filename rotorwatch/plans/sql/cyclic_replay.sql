SELECT position, (position // size)::INTEGER AS cycle, * EXCLUDE (position, place, size)
FROM (
    SELECT unnest(range(place, size * 5 // 2, size)) AS position, *
    FROM (
        SELECT row_number() OVER (ORDER BY row_id) - 1 AS place, count(*) OVER () AS size, *
        FROM unlabelled_readings
    )
)
