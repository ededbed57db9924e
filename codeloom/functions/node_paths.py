"""Ancestor lookups on AST node paths. A path encodes all of a node's ancestors, so no join is needed."""

from collections.abc import Iterable

from codeloom.functions.sql import is_one_of, quote


def parent(path: str) -> str:
    """Return the path of the node's parent."""
    return (
        f"left({path}, length({path}) - length(substring_index({path}, '/', -1)) - 1)"
    )


def nearest_ancestor(
    path: str, node_types: Iterable[str], fields: Iterable[str] = (r"\w+",)
) -> str:
    """Return the path of the nearest ancestor of a given type that contains the node in one of ``fields``.

    Evaluates to an empty string if no ancestor matches.
    """
    return f"regexp_extract({path}, {_ancestor_pattern(node_types, fields)}, 1)"


def nearest_ancestor_field(
    path: str, node_types: Iterable[str], fields: Iterable[str] = (r"\w+",)
) -> str:
    """Return the field that contains the node in the ancestor matched by :func:`nearest_ancestor`."""
    return f"regexp_extract({path}, {_ancestor_pattern(node_types, fields)}, 2)"


def ancestor_paths(path: str, node_types: Iterable[str]) -> str:
    """Return the paths of all ancestors of the given types, outermost first."""
    matches_type = is_one_of("substring_index(step, ':', -1)", node_types)
    return f"""array_compact(transform(split({parent(path)}, '/'),
        (step, depth) -> if({matches_type}, substring_index({path}, '/', depth + 1), NULL)))"""


def _ancestor_pattern(node_types: Iterable[str], fields: Iterable[str]) -> str:
    return quote(rf"^(.*:(?:{'|'.join(node_types)}))/({'|'.join(fields)})\[")
