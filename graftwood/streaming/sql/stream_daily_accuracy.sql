-- with: classified_feed
SELECT *, n_right / n_flows AS recall, sum(n_right) OVER whole_day / sum(n_flows) OVER whole_day AS day_accuracy
FROM (
    SELECT timezone('UTC', started_at)::DATE AS day, label, count(*) AS n_flows,
        count(*) FILTER (prediction = label) AS n_right
    FROM classified_feed
    WHERE started_at IS NOT NULL AND label IS NOT NULL
    GROUP BY ALL
)
WINDOW whole_day AS (PARTITION BY day)
