SELECT * FROM file_states
