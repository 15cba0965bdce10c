-- with: drawn_donors
SELECT pair.run_id, pair.tree_no, side, donor_no, node_pos, feature, threshold, prediction
FROM drawn_donors pair JOIN saved_nodes USING (run_id, tree_no)
WHERE can_graft AND bin(node_pos)[2] <> if(side = 'L', '0', '1')
UNION ALL
SELECT pair.run_id, pair.tree_no, side, donor_no, node_pos, feature, threshold, prediction
FROM drawn_donors pair JOIN saved_nodes node ON node.run_id = pair.run_id AND node.tree_no = donor_no
WHERE can_graft AND bin(node_pos)[2] = if(side = 'L', '0', '1')
