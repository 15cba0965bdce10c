-- with: delivered_flows
SELECT flow_id,
    CASE
        WHEN tag IS NULL THEN 'untagged'
        WHEN label IS NULL THEN 'unknown_class'
        WHEN NOT is_sound THEN 'bad_features'
        ELSE 'written'
    END AS status,
    label
FROM delivered_flows
