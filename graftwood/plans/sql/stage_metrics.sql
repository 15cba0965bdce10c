-- with: stage_scores
SELECT * FROM stage_scores
