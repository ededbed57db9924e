SELECT rel_path, file_id, size_bytes, content_hash FROM found_files WHERE tree = 'old' AND included
