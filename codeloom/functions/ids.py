"""Stable identifiers.

A node's id depends on its file path and its position in the AST, never on line numbers.
Reparsing a file therefore updates the stored elements instead of inserting duplicates.
"""

FILE_ID_LENGTH = 16
ELEMENT_ID_LENGTH = 24


def file_id(rel_path: str) -> str:
    """Return the id of the file at ``rel_path``."""
    return f"substr(sha1({rel_path}), 1, {FILE_ID_LENGTH})"


def content_hash(file_bytes: str) -> str:
    """Return the SHA-256 hash that identifies a version (generation) of a file."""
    return f"sha2({file_bytes}, 256)"


def element_id(*parts: str) -> str:
    """Hash the non-null ``parts`` into a node, edge or document id."""
    return f"substr(sha1(concat_ws('|', {', '.join(parts)})), 1, {ELEMENT_ID_LENGTH})"


def external_symbol_id(caller_file_id: str, callee: str) -> str:
    """Return the node id for an external symbol: a name that a file calls but does not define."""
    return element_id(caller_file_id, f"concat('__external__/', {callee})")
