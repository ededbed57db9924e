"""Pure-Python reference implementation for applying and reverting the replay edit on a file."""

import re
from io import StringIO


def apply_reference_edit(content: bytes, with_marker: bool) -> tuple[str, bytes]:
    """Add or remove the replay marker and return the edit status and resulting file bytes."""
    try:
        text = StringIO(content.decode(), newline=None).read()
    except UnicodeDecodeError:
        return "skipped", content
    segments = re.split(
        r"\n*def _replay_marker\([^)]*\):\n(?:[ \t]+[^\n]*\n?)*",
        text.removeprefix("# replay edit\n"),
    )
    lines = ["".join(segments).rstrip("\n")]
    if with_marker:
        lines = [
            "# replay edit",
            *lines,
            "",
            "",
            "def _replay_marker(n):",
            "    m = n + 1",
            "    return m",
        ]
    result = "\n".join([*lines, ""])
    return ("unchanged", content) if result == text else ("rewritten", result.encode())
