"""Test reaching definitions against handwritten cases and runtime traces of random programs."""

import random
from collections import defaultdict
from contextlib import suppress
from textwrap import indent

import pytest

from codeloom.queries.analysis import path_sensitive_dataflow, unreachable_statements
from tests.support.plain_graph import build_graphs, load_included_files, short_hash
from tests.support.plain_paths import Paths
from tests.support.tables import collect_rows, save_rows

# Each case lists the expected (definition line, use line) pairs for the variable x.
CASES = {
    "overwritten": ("x = 1\nx = x + 1\nuse(x)", {(1, 2), (2, 3)}),
    "deleted": ("x = 1\nif c:\n  del x\n  use(x)\nuse(x)", {(1, 5)}),
    "rebound": ("x = 1\nimport y as x\nuse(x)\nx = 2\ndef x(): pass\nuse(x)", set()),
    "declared": ("x = 1\nx: int\nuse(x)", {(1, 3)}),
    "parameter": ("def f(x,\n  y=x):\n  return x\n  use(x)", {(1, 3)}),
    "loop_target": (
        "x = 1\nfor x in (\n  x):\n  use(x)\nuse(x)",
        {(1, 3), (2, 4), (1, 5), (2, 5)},
    ),
    "endless": ("x = 1\nwhile True:\n  x = 2\n  if c: break\nuse(x)", {(3, 5)}),
    "inline": ("x = 1\nwhile (x :=\n  f(x)):\n  use(x)", {(1, 3), (2, 3), (2, 4)}),
    "short_circuit": ("x = 1\nc and (x := 2)\nuse(x)", {(1, 3), (2, 3)}),
    "first_operand": ("x = 1\n(x := 2) and c\nuse(x)", {(2, 3)}),
    "chained": ("x = 1\na < b < (x := 2)\nuse(x)", {(1, 3), (2, 3)}),
    "choice": (
        "x = 1\na if (x := 2) else b\nuse(x)\n(x := 3) if c else b\nuse(x)",
        {(2, 3), (2, 5), (4, 5)},
    ),
    "inline_in_case": (
        "x = 1\nmatch c:\n  case 1:\n    f(x := 2)\n    use(x)",
        {(4, 5)},
    ),
    "all_true": (
        "x = 1\nif c and (x := f()):\n  use(x)\nelse:\n  use(x)",
        {(2, 3), (1, 5), (2, 5)},
    ),
    "all_false": (
        "x = 1\nif c or (x := f()):\n  raise E(x)\nuse(x)",
        {(1, 3), (2, 3), (2, 4)},
    ),
    "not_all": (
        "x = 1\nif not (c and (x := f())):\n  raise E(x)\nuse(x)",
        {(1, 3), (2, 3), (2, 4)},
    ),
    "not_any": (
        "x = 1\nwhile not (c or (x := f())):\n  use(x)\nuse(x)",
        {(2, 3), (1, 4), (2, 4)},
    ),
    "not_twice": ("x = 1\nif not not (c and (x := f())):\n  use(x)", {(2, 3)}),
    "inverted": (
        "x = 1\nif ~(c and (x := f())):\n  use(x)\nelse:\n  use(x)",
        {(1, 3), (2, 3), (1, 5), (2, 5)},
    ),
    "nested_or": (
        "x = 1\nwhile c and (x := f()) and (d or\n  (x := g())):\n  use(x)",
        {(2, 4), (3, 4)},
    ),
    "comprehension": ("x = 1\n[x\n  for x in\n  x]\nuse(x)", {(3, 2), (1, 4), (1, 5)}),
    "lambda": ("x = 1\nf = (lambda x:\n  x)\nuse(x)", {(2, 3), (1, 4)}),
    "class_body": (
        "x = 1\nclass C:\n  use(x)\n  x = 2\n  use(x)\nuse(x)",
        {(1, 3), (4, 5), (1, 6)},
    ),
    "with_items": ("with (a as x,\n  f(x) as y):\n  use(x)", {(1, 2), (1, 3)}),
    "handler_name": ("x = 1\ntry: f()\nexcept E as x:\n  use(x)\nuse(x)", {(1, 5)}),
    "catch_all": (
        "x = 1\nmatch c:\n  case 1: x = 2\n  case _: x = 3\nuse(x)",
        {(3, 5), (4, 5)},
    ),
    "guarded": (
        "x = 1\nmatch c:\n  case [x]: use(x)\n  case _ if d: x = 3\nuse(x)",
        {(1, 5), (4, 5)},
    ),
    "cleanup": ("while c:\n  try: break\n  finally: x = 1\n  x = 2\nuse(x)", {(3, 5)}),
    "dead_definition": (
        "def f():\n  x = 1\n  if c:\n    return\n    x = 2\n    use(x)\n  use(x)",
        {(2, 7)},
    ),
    "resumed": (
        "x = 0\ntry:\n  g()\n  x = 1\nfinally:\n  use(x)\nuse(x)",
        {(1, 6), (4, 6), (4, 7)},
    ),
    "nested_cleanups": (
        "x = 0\ntry: x = 1\nfinally:\n  try:\n    if c: x = 2; raise E\n  finally:\n    if c: x = 3\nuse(x)",
        {(2, 8), (7, 8)},
    ),
    "last_in_try": ("x = 0\ntry:\n  x = g()\nexcept E:\n  use(x)", {(1, 5)}),
    "swallowed": (
        "with suppress(E):\n  x = 1\n  g()\n  x = 2\nuse(x)",
        {(2, 5), (4, 5)},
    ),
    "deferred": (
        "x = 0\nx = 1\nif c:\n  f = lambda: x\nelse:\n  x = 2\nx = 3\nf()",
        {(2, 4), (7, 4)},
    ),
    "generator": (
        "x = 1\ng = (x for _ in\n  x)\nx = 2\nlist(g)",
        {(1, 2), (1, 3), (4, 2)},
    ),
}


def generate_random_block(rng, depth, statement_types, in_loop=False):
    def generate_body(body_in_loop=in_loop):
        return indent(
            generate_random_block(rng, depth - 1, statement_types, body_in_loop), "  "
        )

    statements = []
    for _ in range(rng.randint(1, 3)):
        name = rng.choice("xy")
        jump = rng.choice(["return", *["break", "continue"] * in_loop])
        match rng.choice(["set", "use", *statement_types * (depth > 0)]):
            case "set":
                statements.append(f"{name} = LINE\n")
            case "use":
                statements.append(f"use({name}, LINE)\n")
            case "if":
                statements.append(
                    f"if flip():\n{generate_body()}"
                    + rng.choice(["", f"else:\n{generate_body()}"])
                )
            case "jump":
                statements.append(f"if flip():\n{generate_body()}  {jump}\n")
            case "while":
                statements.append(
                    f"while flip():\n{generate_body(True)}"
                    + rng.choice(["", f"else:\n{generate_body()}"])
                )
            case "raise":
                statements.append(
                    f"if flip():\n  raise {rng.choice(['KeyError', 'OSError'])}\n"
                )
            case "leave":
                statements.append(f"{jump}\n")
            case "with":
                statements.append(f"with suppress(KeyError):\n{generate_body()}")
            case "try":
                handlers = f"except KeyError:\n{generate_body()}" + rng.choice(
                    ["", f"else:\n{generate_body()}"]
                )
                finally_block = f"finally:\n{generate_body()}"
                statements.append(
                    f"try:\n{generate_body()}"
                    + rng.choice([handlers, finally_block, handlers + finally_block])
                )
    return "".join(statements)


def generate_random_program(seed, depth, statement_types):
    """Generate source for a random function in which each assignment stores its own line number."""
    block = generate_random_block(random.Random(seed), depth, statement_types)
    source = "def run():\n" + indent(
        f"x = LINE\ny = LINE\n{block}use(x, LINE)\nuse(y, LINE)\n", "  "
    )
    return "".join(
        line.replace("LINE", str(n))
        for n, line in enumerate(source.splitlines(True), 1)
    )


def observed_flows(program, num_runs):
    rng, observed_flows, branch_prob = random.Random(0), set(), 0.5
    namespace = {
        "flip": lambda: rng.random() < branch_prob,
        "use": lambda *flow: observed_flows.add(flow),
        "suppress": suppress,
    }
    exec(program, namespace)
    for _ in range(num_runs):
        branch_prob = rng.choice([0.3, 0.5, 0.65])
        with suppress(KeyError, OSError):
            namespace["run"]()
    return observed_flows


NON_RAISING_PROGRAMS = {
    f"plain{seed}": generate_random_program(seed, 2, ["if", "while", "jump"])
    for seed in range(40)
}
RAISING_PROGRAMS = {
    f"raising{seed}": generate_random_program(
        seed, 3, ["try", "try", "raise", "while", "jump"]
    )
    for seed in range(40)
} | {
    f"leaving{seed}": generate_random_program(
        seed, 3, ["try", "try", "with", "while", "if", "leave"]
    )
    for seed in range(30)
}


@pytest.fixture(scope="module")
def flows(spark, data_dir, tmp_path_factory):
    """Return the (definition line, use line) pairs found by the analysis, keyed by file and variable."""
    programs = (
        {name: source for name, (source, _) in CASES.items()}
        | NON_RAISING_PROGRAMS
        | RAISING_PROGRAMS
    )
    files = load_included_files(data_dir) | {
        f"{name}.py": source.encode() for name, source in programs.items()
    }
    input_dir = tmp_path_factory.mktemp("programs")
    save_rows(
        input_dir,
        "source_files",
        [{"rel_path": path, "file_bytes": content} for path, content in files.items()],
    )
    graphs = build_graphs(files).values()
    line_by_node_id = {
        row["node_id"]: row["start_line"] for graph in graphs for row in graph.syntax
    }
    dfg_edges_by_id = {
        edge["edge_id"]: edge
        for graph in graphs
        for edge in graph.edges
        if edge["edge_type"] == "DFG"
    }
    def_use_pairs = defaultdict(set)
    for row in collect_rows(path_sensitive_dataflow(spark, str(input_dir))):
        edge = dfg_edges_by_id.pop(row["edge_id"])
        assert row.items() <= edge.items()
        def_use_pairs[edge["rel_path"].removesuffix(".py"), row["var_name"]].add(
            (line_by_node_id[row["src_id"]], line_by_node_id[row["dst_id"]])
        )
    return def_use_pairs


@pytest.mark.parametrize("name", CASES)
def test_finds_expected_def_use_pairs(flows, name):
    assert flows[name, "x"] == CASES[name][1]


def test_flows_match_runtime_traces_without_exceptions(flows):
    for name, program in NON_RAISING_PROGRAMS.items():
        assert flows[name, "x"] | flows[name, "y"] == observed_flows(
            program, 20_000
        ), program


def test_flows_cover_runtime_traces_with_exceptions(flows):
    for name, program in RAISING_PROGRAMS.items():
        assert flows[name, "x"] | flows[name, "y"] >= observed_flows(
            program, 3_000
        ), program


def test_flows_match_reference_analyzer_with_exceptions(flows):
    for name, program in RAISING_PROGRAMS.items():
        assert flows[name, "x"] | flows[name, "y"] == Paths(program).flows, program


# Each case lists the line numbers of its unreachable statements.
DEAD_CODE_CASES = {
    "endless": (
        "while 1: f()\nwhile True:\n  f()\nelse:\n  f()\ndef g():\n  f()",
        [5, 6],
    ),
    "broken": ("while True:\n  try: break\n  finally: continue\nf()", [4]),
    "swallowed": ("def g():\n  with a: return\n  assert False\n  raise E\n  f()", [5]),
    "class_body": ("class C:\n  raise E\n  f()\nf()", [3, 4]),
    "handlers": (
        "try: raise E\nexcept: raise\nexcept E: f()\nelse: f()\nfinally: f()\nf()",
        [3, 4, 6],
    ),
    "groups": ("try: pass\nexcept* E: f()\nf()", []),
    "cases": (
        "match a:\n  case [_] | (1 as b): f()\n  case c if d: f()\n  case (2 | _) as e: f()\n  case 3: f()",
        [5],
    ),
    "deep": (
        "".join(f"{' ' * n}try: pass\n{' ' * n}finally:\n" for n in range(4))
        + "     raise E\nf()",
        [10],
    ),
}


def test_unreachable_statements(spark, tmp_path):
    programs = DEAD_CODE_CASES | {
        name: (program, Paths(program).dead_lines)
        for name, program in RAISING_PROGRAMS.items()
    }
    files = [
        {"rel_path": f"{name}.py", "file_bytes": source.encode()}
        for name, (source, _) in programs.items()
    ]
    save_rows(
        tmp_path,
        "source_files",
        [*files[3:], {"rel_path": "endless.py", "file_bytes": b"raise E; f()"}],
    )
    save_rows(tmp_path, "library_files", files[:3])
    unreachable_rows = collect_rows(unreachable_statements(spark, str(tmp_path)))
    for name, (source, expected_lines) in programs.items():
        file_id = short_hash(f"{name}.py", length=16)
        assert (
            sorted(
                row["start_line"]
                for row in unreachable_rows
                if row["file_id"] == file_id
            )
            == expected_lines
        ), source
