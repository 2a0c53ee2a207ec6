-- uses: tile_descent, tile_items
WITH sums AS (
    SELECT poll_id, quadkey,
           (SELECT coalesce(sum(customers_out), 0) FROM tile_items i
            WHERE i.poll_id = t.poll_id AND i.quadkey = t.quadkey AND is_cluster)::BIGINT AS cluster_customers,
           (SELECT coalesce(sum(customers_out), 0) FROM tile_items i
            WHERE i.poll_id = t.poll_id AND i.quadkey[:-2] = t.quadkey AND i.quadkey[-1] BETWEEN '0' AND '3'
           )::BIGINT AS child_customers,
           (SELECT count(*) FROM tile_descent c
            WHERE c.poll_id = t.poll_id AND c.quadkey[:-2] = t.quadkey AND c.quadkey[-1] BETWEEN '0' AND '3'
              AND c.tile_state IN ('bad', 'missing'))::INT AS n_failed_children
    FROM tile_descent t
    WHERE expanded
)
SELECT *, ['lost', 'balanced', 'excess'][2 + sign(child_customers - cluster_customers)] AS verdict FROM sums
