-- with: stated_class_metrics
SELECT * FROM stated_class_metrics
