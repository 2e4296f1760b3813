SELECT
    campus, trip, CAST(boarded_at AS DATE) AS trip_date, count(*) AS boardings,
    min(boarded_at) AS first_boarding, max(boarded_at) AS last_boarding,
    CAST(sum(coalesce(price, 0)) AS DECIMAL(16, 2)) AS fares
FROM (SELECT DISTINCT campus, trip, student_id, boarded_at, price FROM bus_boardings_load WHERE accepted)
GROUP BY ALL
