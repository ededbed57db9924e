"""Small synthetic test tables containing nulls, duplicates, conflicting values and corrupted text."""

import json
import random
from datetime import UTC, datetime, timedelta

from codeloom.sources.message_formats import TOPICS
from codeloom.sources.schemas import EDGE_COUNT_COLUMNS

# Avoids id and offset collisions with the sample data that these rows are appended to.
FIRST_NUMBER = 1_000_000
START = datetime(2025, 3, 10, 23, 30, tzinfo=UTC)

ALL_CONSTRUCTS_SOURCE = b"""\
import a.b as c, d
from ..m import x, y as z
from . import w
from n import *
type Alias[T] = list[T]
@decorate(flag)
async def outer(p, /, q=default, *rest, k: hint = 0x1F, **more) -> result:
    global g
    def inner(): return p
    async for i in rest:
        await inner()
    else:
        del q
    async with k as held, more:
        held += 1
    try:
        q = {**more, "k": (lambda v: v + p)(k)}
    except* ValueError as error:
        raise
    finally:
        pass
        table[0](f"{q!r:>{k}}", b"bytes", 1e400, 2j, ..., None)
    match q:
        case {"k": [first, *others], **left} if (n := first):
            return [e for e in others if e > n]
        case Point(x=0) | None:
            while q: q = q - 1 if q else 0
class Shape(Base, metaclass=Meta):
    def inner(self): self.inner(); Shape()
"""

SOURCES = {
    "every/construct.py": ALL_CONSTRUCTS_SOURCE,
    "every/crlf.py": ALL_CONSTRUCTS_SOURCE.replace(b"\n", b"\r\n"),
    "a/B.py": b'X = "1"\n',
    "a/b.py": b"",
    "a-b.py": b"\n\n",
    "a/__init__.py": b"x = 1\rx = x + 1\r",
    ".hidden/_private [1] 50%=x.py": b"x = 1\x0c\ny = '\xe2\x80\xa8'\n\xef\xac\x81 = y  # \xc2\xa0",
    "caf\u00e9/latin.py": b"# coding: latin-1\nname = '\xe9\xff'\n",
    "cafe\u0301/\U0001f600.py": b"long = '" + "\U0001f600".encode() * 200 + b"'\n",
    "cafe\u0301/\uff5e.py": b"deep = " + b" + ".join([b"1"] * 300) + b"\n",
    "broken/bom.py": b"\xef\xbb\xbfx = 1\n",
    "broken/nul.py": b"x = 1\x00\n",
    "broken/tabs.py": b"if x:\n        a\n\tb\n",
    "broken/indent.py": b"def f():\nreturn\n",
    "many/imports.py": b"".join(b"import m%d\n" % number for number in range(130)),
    "many/flows.py": b"def f(v):\n" + b"    v = v + v\n" * 30,
    "marked/once.py": b"# replay edit\nx = 1\n\n\ndef _replay_marker(n):\n    m = n + 1\n    return m\n",
    "marked/twice.py": b"# replay edit\n" * 2
    + b"def _replay_marker():\n\tx\n\n\ndef _replay_marker(a):\n y",
    "Tests/testX.py": b"return 1\n",
    "build.py": b"f()\ndef f(): pass\ndef f(): pass\n",
    ".py": b"pass\n",
    "x/dist/tests/test_.py": b"",
    "x/_test.py": b"",
    "x/a_pb2_grpc.py": b"",
    "x/notes.PY": b"",
}

REVISIONS = {
    "every/construct.py": b"first = 0\n" + ALL_CONSTRUCTS_SOURCE,
    "every/crlf.py": ALL_CONSTRUCTS_SOURCE,
    "a/B.py": b'# a comment\nX = "1"\n',
    "a/b.py": b"def (\n",
    "a/__init__.py": b"y = 1\rx = y + 1\r",
    "broken/indent.py": b"def f():\n return\n",
    "broken/nul.py": b"x = 2\x00\n",
    "many/flows.py": b"def f(v):\n    return v\n",
    "new/file.py": b"print(1)\n",
    "build.py": None,
}

_FILE_IDS = [f"f{number}" for number in range(8)]
_HASHES = ["h1", "h1", "h1", "h2", "H1", ""]
_IDS = [
    *(f"n{number}" for number in range(60)),
    "TESTNODE1",
    "TESTNODE2",
    "testnode3",
    "",
    "\u00e9",
]
_PATHS = [
    "pkg/__init__.py",
    "pkg/a.py",
    "pkg/a/b.py",
    "pkg.a.py",
    "solo.py",
    ".dot/x.py",
    "Pkg/a.py",
    "c.py",
]
_IMPORTS = [
    "pkg",
    "pkg.a.run",
    "pkg.a.b.run",
    "pkg.ab",
    "solo.*",
    "solo.run",
    ".dot.x.run",
    "c.eval",
    "c",
    None,
]
_FUNCTION_TYPES = ["FunctionDef", "FunctionDef", "AsyncFunctionDef"]
_TYPES = [
    "Module",
    *_FUNCTION_TYPES,
    "Call",
    "Name",
    "Store",
    "arg",
    "Assign",
    "If",
    "ExternalSymbol",
]
_TIMES = [
    "2025-03-10T23:30:00Z",
    "2025-03-11T05:19:59.999999+05:30",
    "2025-03-10T18:20:00.5-05:00",
    "2025-03-10T23:30:00",
    "2025-02-30T10:00:00+00:00",
    "soon",
]
_LOG_LINES = [
    "=== spark start ===",
    "=== SPARK Restart",
    " === spark start",
    "",
    "batch {0}: upserted {1} metadata docs",
    "batch {0}: upserted {1} metadata docs",
    "[==>]\rbatch {0}: upserted 1 metadata docsbatch {1}: upserted 007 metadata docs",
    "batch {0}: upserted {1} metadata do",
    "batch 1234567890123456789: upserted 1 metadata docs",
]


class _RowGenerator(random.Random):
    def maybe(self, choices):
        return None if self.random() < 0.12 else self.choice(choices)

    def moment(self):
        step = self.choice(
            [timedelta(minutes=5), timedelta(minutes=30), timedelta(days=1)]
        )
        return (
            START
            + step * self.randrange(8)
            + timedelta(microseconds=self.choice([0, 0, 1]))
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def node(self, node_id):
        if self.random() < 0.08:
            return {"node_id": node_id}
        return {
            "node_id": node_id,
            "node_type": "FunctionDef" if node_id in _IDS[:5] else self.maybe(_TYPES),
            "node_label": self.maybe(["run", "run", "Run", "eval", "system", ""]),
            "start_line": self.maybe([1, 2, -(2**31)]),
            "end_line": self.maybe([2, 2**31 - 1]),
            "scope_id": self.maybe(_IDS[:7]),
            "file_id": self.maybe(_FILE_IDS),
            "rel_path": self.maybe(_PATHS),
            "file_hash": self.maybe(_HASHES),
        }

    def edges(self):
        endpoints = _IDS + _IDS[:5] * 4
        keys = {
            (f"e{self.randrange(200)}", self.choice(endpoints), self.choice(endpoints))
            for _ in range(260)
        }
        return [
            {
                **dict(zip(("edge_id", "src_id", "dst_id"), key)),
                "edge_type": self.maybe(
                    ["AST", "AST", "CFG", "CFG", "DFG", "CALL", "CALL", "ast"]
                ),
                "file_id": self.maybe(_FILE_IDS),
                "file_hash": self.maybe(_HASHES),
            }
            for key in sorted(keys)
        ]

    def document(self, index):
        count_columns = (
            "loc",
            "num_ast_nodes",
            "num_edges",
            "num_functions",
            "num_classes",
        )
        return {
            "doc_id": f"d{self.randrange(100)}-{index}",
            "file_id": _FILE_IDS[index % len(_FILE_IDS)],
            "rel_path": self.maybe([_PATHS[index % len(_PATHS)]]),
            "file_hash": self.maybe(_HASHES),
            **{name: self.maybe([0, 3, 12, 2**31 - 1]) for name in count_columns},
            "edge_counts": self.maybe(
                [{name: self.maybe([1, 5]) for name in EDGE_COUNT_COLUMNS.values()}]
            ),
            "imports": self.maybe([self.choices(_IMPORTS, k=5)]),
        }

    def json_object(self, fields):
        body = {
            field.name: self.json_value(field)
            for field in fields
            if self.random() > 0.05
        }
        return body | self.choice([{}, {}, {"extra": {"id": [1, {"file_id": "x"}]}}])

    def json_value(self, field):
        if self.random() < 0.08:
            return self.choice(
                [None, 7, 2.0, 2.5, "2", True, [], ["x", 1], {"a": 1}, 2**31, ""]
            )
        if field.children:
            return self.json_object(field.children)
        by_kind = {
            "integer": [0, 1, 2, 3],
            "date-time": _TIMES,
            "strings": [[], ["b", "a"], [None]],
        }
        by_name = {"file_id": _FILE_IDS[:4], "file_hash": _HASHES, "rel_path": _PATHS}
        return self.choice(
            field.choices
            or by_kind.get(field.kind)
            or by_name.get(field.name)
            or _IDS[-9:]
        )

    def messages(self, topic):
        rows = []
        for position in self.sample(range(400), 220):
            text = json.dumps(
                self.json_object(topic.fields), indent=self.choice([None, 1])
            )
            malformed = [
                None,
                "",
                "null",
                f"[{text}]",
                text[:-9],
                text + " x",
                text + text,
                f"{text},{text}",
            ]
            rows.append(
                {
                    "msg_offset": FIRST_NUMBER + position // 3,
                    "msg_partition": position % 3,
                    "msg_time": self.moment(),
                    "msg_key": self.maybe(_IDS[-30:]),
                    "msg_value": (
                        self.choice(malformed) if self.random() < 0.15 else f" {text}\n"
                    ),
                }
            )
        return self.with_repeats(rows)


LIBRARY = {
    next(iter(SOURCES)): b"class Replaced: pass\n",
    "rooted.py": b"from . import kit\nfrom .kit import A\nimport kit.deep.leaf, outside.thing\nimport kit.no as no\n",
    "kit/__init__.py": b"from . import shapes, absent\nfrom .shapes import A as Alias, ring\nfrom .. import up\n",
    "kit/deep/leaf.py": b"""\
import kit.shapes
from ..shapes import *
from kit import Alias, deep, ring
first = second = (third, fourth) = 1, 2
typed: int = 1
declared: int
class Near(kit.shapes.D[int][str], Unknown, first, kit.shapes.A.inner, kit[0].Alias):
    hidden = 1
    async def run(self): pass
def make():
    class Local(deep.leaf.Near, Alias): pass
""",
    "kit/shapes.py": b"""\
from kit import ring
class A:
    def run(self): pass
    def stop(self): pass
class B(A): pass
class C(A):
    def stop(self): pass
    if A:
        def nested(self): pass
class D(B, C): pass
class Twice(A, A): pass
class Contrary(A, B): pass
class Heir(Contrary):
    def own(self): pass
class Hen(Egg): pass
class Egg(Hen, A): pass
class Own(Own): pass
""",
}


def awkward_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table. Only key and non-null constraints are guaranteed."""
    generator = _RowGenerator(seed)
    saves = [
        {
            "save_id": FIRST_NUMBER + index,
            "rel_path": generator.choice(
                [*list(SOURCES)[2:14], "fresh.py", "x/_test.py"]
            ),
            "saved_at": generator.moment(),
            "file_bytes": generator.choice(
                [None, b"def (", b"if", b"", b"a = 1\n", b"a = f(a)\nb = 2\n"]
            ),
        }
        for index in range(60)
    ]
    revised = {
        path: content
        for path, content in (SOURCES | REVISIONS).items()
        if content is not None
    }
    return {
        "source_files": [
            {"rel_path": path, "file_bytes": content}
            for path, content in SOURCES.items()
        ],
        "revised_files": [
            {"rel_path": path, "file_bytes": content}
            for path, content in revised.items()
        ],
        "library_files": [
            {"rel_path": path, "file_bytes": content}
            for path, content in LIBRARY.items()
        ],
        "file_saves": generator.with_repeats(saves),
        "manifest_entries": [
            {
                "rel_path": path,
                "file_id": file_id,
                "size_bytes": 10**9,
                "content_hash": "h1",
            }
            for path, file_id in zip(_PATHS, [*_FILE_IDS[:6], "unseen"])
        ],
        "graph_nodes": generator.with_repeats(
            [generator.node(node_id) for node_id in _IDS if generator.random() > 0.1]
        ),
        "graph_edges": generator.with_repeats(generator.edges()),
        "file_documents": [generator.document(index) for index in range(13)],
        **{topic.table: generator.messages(topic) for topic in TOPICS},
        "stream_log": [
            {
                "log_id": FIRST_NUMBER + line_no % 3,
                "line_no": line_no,
                "log_line": generator.choice(_LOG_LINES).format(
                    generator.randrange(4), generator.randrange(4)
                ),
            }
            for line_no in generator.sample(range(-20, 300), 150)
        ],
    }
