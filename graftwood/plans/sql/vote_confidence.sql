-- with: weighted_winners
SELECT *, sum(n_right) OVER at_least / sum(n_flows) OVER at_least AS precision_at_least
FROM (
    SELECT prediction, agreeing, count(*) AS n_flows, count(*) FILTER (label = prediction) AS n_right
    FROM weighted_winners
    GROUP BY ALL
)
WINDOW at_least AS (PARTITION BY prediction ORDER BY agreeing DESC)
