WITH entry AS (
    SELECT unnest(range(80)) AS position, unnest(features) AS value FROM labeled_flows WHERE len(features) = 80
)
SELECT feature::INT AS feature,
    count(position) - count(value) AS n_null,
    count(*) FILTER (NOT isfinite(value)) AS n_nonfinite,
    count(*) FILTER (isfinite(value)) AS n_finite,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    avg(value) FILTER (isfinite(value)) AS mean_value,
    coalesce(min_value = max_value, false) AS is_constant
FROM range(80) features(feature)
LEFT JOIN (SELECT position, if(value = 0, 0, value) AS value FROM entry) ON position = feature
GROUP BY feature
