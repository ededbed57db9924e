SELECT * FROM triples
