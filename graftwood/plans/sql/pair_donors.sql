-- with: drawn_donors
SELECT run_id, tree_no, side, donor_no FROM drawn_donors
