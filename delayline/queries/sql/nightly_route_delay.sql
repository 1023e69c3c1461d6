SELECT * FROM {{nightly_rows}} WHERE event_date = DATE '2024-03-12'
