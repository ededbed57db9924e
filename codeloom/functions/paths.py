"""SQL expressions for relative file paths. Matching is case-sensitive and paths are not normalised."""

import re

from codeloom.functions.sql import quote

# Directories and file names that hold tests, packaging or generated code.
EXCLUDED_DIRECTORIES = ("tests", "test", ".git", "__pycache__", "build", "dist")
EXCLUDED_NAME_PATTERNS = (
    "test_*.py",
    "*_test.py",
    "conftest.py",
    "setup.py",
    "_version.py",
    "*_pb2.py",
    "*_pb2_grpc.py",
)


def is_python(path: str) -> str:
    """Check whether the path is a Python source file."""
    return f"endswith({path}, '.py')"


def excluded_directory(path: str) -> str:
    """Return the leftmost excluded directory in the path, or null."""
    names = "|".join(map(re.escape, EXCLUDED_DIRECTORIES))
    return f"nullif(regexp_extract({path}, {quote(f'(?:^|/)({names})/')}, 1), '')"


def excluded_pattern(path: str) -> str:
    """Return the first exclusion pattern that matches the whole file name, or null."""
    file_name = f"substring_index({path}, '/', -1)"
    branches = " ".join(
        f"WHEN {file_name} LIKE {_glob_to_like(pattern)} THEN {quote(pattern)}"
        for pattern in EXCLUDED_NAME_PATTERNS
    )
    return f"CASE {branches} END"


def is_included(path: str, apply_exclusions: bool = True) -> str:
    """Check whether discovery includes the path. Without ``apply_exclusions``, all Python files match."""
    if not apply_exclusions:
        return is_python(path)
    matched_rule = f"coalesce({excluded_directory(path)}, {excluded_pattern(path)})"
    return f"({is_python(path)} AND {matched_rule} IS NULL)"


def top_directory(path: str) -> str:
    """Return the top-level directory, or the file name for a file at the root."""
    return f"substring_index({path}, '/', 1)"


def path_sort_key(path: str) -> str:
    """Return a sort key that keeps a directory's files together: ``a/b.py`` sorts before ``a-b.py``."""
    return f"split({path}, '/')"


def module_name(path: str) -> str:
    """Return the file's dotted module name, or the package name for ``__init__.py``."""
    dotted_name = rf"replace(regexp_replace({path}, r'\.py\z', ''), '/', '.')"
    return rf"regexp_replace({dotted_name}, r'\.__init__\z', '')"


def _glob_to_like(pattern: str) -> str:
    return quote(pattern.replace("_", "!_").replace("*", "%")) + " ESCAPE '!'"
