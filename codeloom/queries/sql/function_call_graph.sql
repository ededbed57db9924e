SELECT * FROM call_pairs
