-- with: weighted_winners
SELECT flow_id, label, prediction, weight, margin FROM weighted_winners
