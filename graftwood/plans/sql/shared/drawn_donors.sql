WITH tree AS (
    SELECT run_id, tree_no, feature IS NOT NULL AND threshold IS NOT NULL AS has_branches,
        row_number() OVER (PARTITION BY run_id ORDER BY tree_no) - 1 AS pos,
        count(*) OVER (PARTITION BY run_id) AS size
    FROM saved_nodes
    WHERE node_pos = 1
), recipient AS (
    SELECT *, ('0x' || md5(concat_ws(':', run_id, 1, tree_no, side))[1:8])::BIGINT AS draw
    FROM (SELECT *, unnest(['L', 'R']) AS side FROM tree WHERE size > 1)
)
SELECT recipient.run_id, recipient.tree_no, side, donor.tree_no AS donor_no, recipient.pos,
    recipient.has_branches AND donor.has_branches AS can_graft
FROM recipient
JOIN tree donor
  ON donor.run_id = recipient.run_id
 AND donor.pos = (recipient.pos + 1 + draw % (recipient.size - 1)) % recipient.size
