SELECT feed.*, classes.label
FROM (
    SELECT DISTINCT ON (flow_id) *,
        nullif(lower(trim(class_name, ' ')), '') AS tag,
        coalesce(len(features) = 80 AND len(list_filter(features, lambda x: isfinite(x))) = 80, false) AS is_sound
    FROM flow_feed
) feed
LEFT JOIN traffic_classes classes ON classes.class_name = feed.tag
