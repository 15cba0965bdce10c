SELECT * FROM labeled_flows
WHERE label BETWEEN 0 AND 13
  AND len(features) = 80
  AND len(list_filter(features, lambda x: isfinite(x))) = 80
