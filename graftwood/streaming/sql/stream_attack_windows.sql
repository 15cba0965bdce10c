-- with: classified_feed
SELECT hour_start, host, sum(n)::BIGINT AS n_flows,
    coalesce(sum(n) FILTER (prediction <> 0), 0)::BIGINT AS n_attacks, sum(late)::BIGINT AS n_late,
    first(prediction ORDER BY n DESC, prediction) FILTER (prediction <> 0) AS top_attack
FROM (
    SELECT date_trunc('hour', timezone('UTC', started_at)) AS hour_start, host, prediction, count(*) AS n,
        count(*) FILTER (exported_at > started_at + INTERVAL 10 MINUTE) AS late
    FROM classified_feed
    WHERE started_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
