"""Tests for the discovery queries that apply and reset the marker edit."""

from hashlib import sha256

import pytest
from codeloom.queries import discovery
from tests.support.awkward_rows import SOURCES
from tests.support.plain_edits import apply_reference_edit
from tests.support.plain_graph import is_kept, load_included_files
from tests.support.tables import assert_same_rows

PYTHON_FILES = {
    path: content for path, content in SOURCES.items() if path.endswith(".py")
}
SORTED_PATHS = sorted(filter(is_kept, SOURCES), key=lambda path: path.split("/"))


@pytest.mark.parametrize(
    "query", [discovery.reset_marker_edit, discovery.apply_marker_edit]
)
def test_marker_edits_match_reference(spark, data_dir, query):
    expected = []
    for path, content in load_included_files(data_dir).items():
        outcome, edited_content = apply_reference_edit(
            content, query is discovery.apply_marker_edit
        )
        digest = sha256(edited_content).hexdigest()
        expected.append(
            {
                "rel_path": path,
                "outcome": outcome,
                "size_bytes": len(edited_content),
                "content_hash": digest,
            }
        )
    assert_same_rows(query(spark, data_dir), expected)
