-- Stop times with their valid times in seconds.
SELECT *, seconds[1] AS arrives, seconds[2] AS departs
FROM (
    SELECT *, list_transform([arrival_time, departure_time], lambda clock:
        CASE WHEN regexp_full_match(clock, '\d\d?:[0-5]\d:[0-5]\d') THEN
            split_part(clock, ':', 1)::INT * 3600 + split_part(clock, ':', 2)::INT * 60
            + split_part(clock, ':', 3)::INT
        END) AS seconds
    FROM stop_times
)
