-- with: class_scores
SELECT * FROM class_scores
