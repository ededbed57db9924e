SELECT * FROM triples ORDER BY edge_id, src_id, dst_id LIMIT 100
