SELECT from_stop_id, to_stop_id, len(times) AS passage_count, planned_seconds,
       times[(50 * len(times) + 99) // 100] AS typical_seconds,
       times[(85 * len(times) + 99) // 100] AS reliable_seconds,
       reliable_seconds - planned_seconds AS shortfall_seconds
FROM (
    SELECT from_stop_id, to_stop_id, avg(planned) AS planned_seconds,
           list(taken ORDER BY taken) AS times
    FROM {{passages}}
    WHERE planned >= 0 AND taken >= 0
    GROUP BY ALL
)
