-- uses: door_outcome
SELECT vin, crash_date,
    (row_number() OVER (PARTITION BY vin, crash_date ORDER BY min(place)))::INT AS group_no,
    status, opened_after_s, string_agg(door, ',' ORDER BY place) AS doors
FROM (SELECT *, list_position(['driver', 'passenger', 'rear_left', 'rear_right'], door) AS place FROM door_outcome)
GROUP BY vin, crash_date, status, opened_after_s
