-- with: answered_rows
SELECT later.run_id, later.generation, count(*) AS n_flows,
    count(*) FILTER (later.prediction <> earlier.prediction) AS changed,
    count(*) FILTER (earlier.prediction <> earlier.label AND later.prediction = later.label) AS repaired,
    count(*) FILTER (earlier.prediction = earlier.label AND later.prediction <> later.label) AS spoiled
FROM (SELECT DISTINCT * FROM answered_rows) later
JOIN (SELECT DISTINCT * FROM answered_rows) earlier
  ON earlier.run_id = later.run_id AND earlier.flow_id = later.flow_id AND earlier.generation = later.generation - 1
GROUP BY ALL
