-- The Python files of both revisions, with the rules that exclude them.
WITH trees AS (
    SELECT 'old' AS tree, * FROM source_files
    UNION ALL
    SELECT 'new', * FROM revised_files
)
SELECT tree, rel_path,
    left(sha1(rel_path), 16) AS file_id,
    octet_length(file_bytes) AS size_bytes,
    sha256(file_bytes) AS content_hash,
    string_split(rel_path, '/') AS parts,
    [part FOR part IN parts[:-2]
        IF part IN ('tests', 'test', '.git', '__pycache__', 'build', 'dist')][1] AS excluded_dir,
    [pattern FOR pattern IN
        ['test_*.py', '*_test.py', 'conftest.py', 'setup.py', '_version.py', '*_pb2.py', '*_pb2_grpc.py']
        IF parts[-1] GLOB pattern][1] AS excluded_pattern,
    excluded_dir IS NULL AND excluded_pattern IS NULL AS included
FROM trees
WHERE ends_with(rel_path, '.py')
