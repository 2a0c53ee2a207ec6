-- uses: parsed_items
SELECT poll_id, quadkey, item_no, is_cluster, customers_out, raw_id FROM parsed_items
