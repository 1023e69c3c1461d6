SELECT * FROM {{nightly_rows}} WHERE event_date = DATE '2024-03-05'
UNION ALL BY NAME
SELECT * EXCLUDE (written_at) FROM route_delay_history WHERE event_date <> DATE '2024-03-05'
