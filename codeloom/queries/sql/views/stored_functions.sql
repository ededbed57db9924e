-- The stored function definitions.
SELECT * FROM stored_nodes WHERE node_type IN ('FunctionDef', 'AsyncFunctionDef')
