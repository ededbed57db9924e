SELECT rel_path, included, excluded_dir, excluded_pattern FROM found_files WHERE tree = 'old'
