SELECT from_stop_id, to_stop_id, count(*) AS passage_count, avg(gain) AS avg_gain_seconds,
       max(gain) AS max_gain_seconds
FROM {{passages}}
GROUP BY ALL
