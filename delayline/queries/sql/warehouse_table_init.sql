SELECT 'Table created successfully' AS status, count(*) AS total_records,
       count(DISTINCT event_date) AS partition_count
FROM route_delay_history
