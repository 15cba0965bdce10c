-- with: grafted_nodes
SELECT * FROM grafted_nodes
