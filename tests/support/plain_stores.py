"""Simulate the expected contents of the stores and topics, one file at a time."""

from tests.support.plain_graph import FileGraph, graph_of, build_graphs


class PlainStores:
    """Expected store state after applying changesets, each mapping paths to content (None to delete)."""

    def __init__(self, *changesets):
        self.graphs, self.documents = {}, {}
        for path, content in (
            change for changeset in changesets for change in changeset.items()
        ):
            self.graphs[path] = (
                FileGraph() if content is None else graph_of(path, content)
            )
            if not self.graphs[path].error_type:
                self.documents[path] = self.graphs[path].document

    def file(self, path):
        graph = self.graphs[path]
        document = self.documents.get(path) or {}
        return {
            "rel_path": path,
            "file_state": (
                "broken"
                if graph.error_type
                else "parsed" if graph.document else "deleted"
            ),
            "nodes": len(graph.nodes),
            "edges": len(graph.edges),
            "doc_hash": document.get("file_hash"),
            "doc_nodes": document.get("num_ast_nodes"),
        }

    def elements(self):
        records = [
            ("document", row["file_id"], None, row)
            for row in self.documents.values()
            if row
        ]
        for graph in self.graphs.values():
            records += [
                ("node", row["node_id"], row["node_type"], row) for row in graph.nodes
            ]
            records += [
                ("edge", row["edge_id"], row["edge_type"], row) for row in graph.edges
            ]
        columns = ("element_kind", "element_id", "element_type", "file_id", "file_hash")
        return [
            dict(zip(columns, (*element, row["file_id"], row["file_hash"])))
            for *element, row in records
        ]


def failed_checks(before, after, path):
    old_file = before.file(path)
    new_file = after.file(path)
    replayed = before.graphs[path].stamp != after.graphs[path].stamp
    checks = {
        "hash_changed": replayed,
        "graph_changed": (old_file["nodes"], old_file["edges"])
        != (new_file["nodes"], new_file["edges"]),
        "doc_id_stable": old_file["doc_hash"] and new_file["doc_hash"],
        "doc_hash_updated": old_file["doc_hash"]
        and old_file["doc_hash"] != new_file["doc_hash"],
        "single_document": new_file["doc_hash"],
        "one_document_sent": replayed and new_file["file_state"] == "parsed",
    }
    return [name for name, passed in checks.items() if not passed]


def build_expected_messages(files):
    """Return the envelope of every message emitted by a parser run on ``files``."""
    messages = []
    for graph in build_graphs(files).values():
        events = [
            ("cpg.nodes", "node", row["node_id"], row["node_type"], {})
            for row in graph.nodes
        ]
        events += [
            ("cpg.edges", "edge", row["edge_id"], row["edge_type"], {"rel_path": None})
            for row in graph.edges
        ]
        if graph.document:
            events.append(
                ("cpg.metadata", "metadata", graph.stamp["file_id"], None, {})
            )
        else:
            events.append(
                (
                    "cpg.errors",
                    "error",
                    graph.stamp["file_id"],
                    None,
                    {"file_hash": None},
                )
            )
        columns = ("topic", "event_type", "msg_key", "element_type")
        envelope = graph.stamp | {"schema_version": "1.0.0"}
        messages += [
            envelope | dict(zip(columns, values)) | null_fields
            for *values, null_fields in events
        ]
    return messages
