"""Tests that indirect calls resolve to the functions invoked at runtime."""

import runpy
import sys
from collections import Counter

import pytest

from codeloom.queries.analysis import dynamic_call_resolution
from tests.support.plain_graph import build_graphs, load_included_files
from tests.support.tables import write_files, collect_rows, save_rows

PROGRAM = {
    "zoo/__init__.py": b"from .animals import Dog as Hound\n",
    "zoo/animals.py": b"""\
class Animal:
    def speak(self): pass
    def sleep(self): pass
class Dog(Animal):
    def speak(self):
        super().speak()
        self.sleep()
class Cat(Animal):
    def speak(self): pass
def adopt():
    return Cat()
def feed(): pass
""",
    "visit.py": b"""\
import zoo.animals as park
from zoo import Hound
from zoo.animals import Cat, adopt, feed
def speak(): pass
class Keeper:
    def __init__(self):
        self.pet = Hound()
    def work(self):
        self.pet.speak()
    def rest(self): pass
def greet(cat: Cat, stranger):
    cat.speak()
    stranger.rest()
    dog.sleep()
dog = Hound()
dog.speak()
same = dog if dog else None
same.sleep()
stray = adopt()
stray.speak()
park.feed()
actions = {"feed": feed}
actions["feed"]()
getattr(dog, "speak")()
chosen = speak
chosen()
for pet in [stray]:
    pet.speak()
keeper = Keeper()
keeper.work()
greet(stray, keeper)
""",
    "mixins.py": b"""\
import zoo.animals
class Root:
    def run(self): pass
    def go(self):
        self.step()
    def step(self): pass
class Left(Root): pass
class Right(Root):
    def run(self): pass
    def step(self): pass
class Apart:
    def run(self): pass
class First(Right, Apart): pass
class Deep(Left, Apart): pass
class Diamond(Left, Right): pass
class Puppy(zoo.animals.Dog): pass
First().run()
Deep().run()
Diamond().run()
Root().go()
zoo.animals.feed()
zoo.animals.Cat().speak()
Puppy().sleep()
""",
    "outside.py": b"import os\nos.getcwd()\nnames = []\nnames.append(1)\n', '.join(names)\nmystery.close()\n",
}


@pytest.fixture(scope="module")
def resolved(spark, data_dir, tmp_path_factory):
    """Return a (resolution row, call node, target node or None) tuple for each call."""
    renamed_files = {f"renamed{i}.py": PROGRAM["mixins.py"] for i in range(8)}
    sources = load_included_files(data_dir) | PROGRAM | renamed_files
    input_dir = tmp_path_factory.mktemp("program")
    save_rows(
        input_dir,
        "source_files",
        [
            {"rel_path": path, "file_bytes": content}
            for path, content in sources.items()
        ],
    )
    nodes = {
        row["node_id"]: row
        for graph in build_graphs(sources).values()
        for row in graph.syntax
    }
    calls = collect_rows(dynamic_call_resolution(spark, str(input_dir)))
    indirect_call_ids = {
        row["parent_id"]
        for row in nodes.values()
        if row["field_name"] == "func" and row["node_type"] != "Name"
    }
    assert len(calls) == len({row["call_id"] for row in calls} | indirect_call_ids)
    return [(row, nodes[row["call_id"]], nodes.get(row["target_id"])) for row in calls]


def trace_runtime_calls(root):
    runtime_calls = set()

    def record_call(frame, event, _):
        caller_frame = frame.f_back
        callee_code = frame.f_code
        if event == "call" and callee_code.co_filename.startswith(root):
            site = (
                caller_frame.f_code.co_filename.removeprefix(f"{root}/"),
                caller_frame.f_lineno,
            )
            runtime_calls.add(
                (
                    *site,
                    callee_code.co_filename.removeprefix(f"{root}/"),
                    callee_code.co_firstlineno,
                )
            )

    sys.setprofile(record_call)
    try:
        runpy.run_path(f"{root}/visit.py")
        runpy.run_path(f"{root}/mixins.py")
    finally:
        sys.setprofile(None)
    return runtime_calls


def test_resolved_targets_match_runtime_trace(resolved, tmp_path, monkeypatch):
    monkeypatch.syspath_prepend(write_files(tmp_path, PROGRAM))
    runtime_calls = trace_runtime_calls(str(tmp_path))
    internal_calls = [
        entry
        for entry in resolved
        if entry[1]["rel_path"] in PROGRAM.keys() - {"outside.py"}
    ]
    assert len(internal_calls) == 24
    for row, call, target in internal_calls:
        assert target and row["candidates"] == (
            2 if call["code_line"] == "self.step()" else 1
        ), call["code_line"]
        call_edge = (
            call["rel_path"],
            call["start_line"],
            target["rel_path"],
            target["start_line"],
        )
        # Cat has no user-defined constructor, so instantiating it does not appear in the trace.
        assert (
            call_edge in runtime_calls
            or row["method_name"] == target["node_label"] == "Cat"
        )


def test_resolution_is_independent_of_file_name(resolved):
    target_counts = Counter(
        (call["preorder"], target["preorder"], row["candidates"])
        for row, call, target in resolved
        if call["rel_path"].startswith(("renamed", "mixins"))
    )
    assert list(target_counts.values()) == [9] * 9


def test_external_receivers_are_typed_but_have_no_target(resolved):
    external_calls = {
        row["method_name"]: row
        for row, call, _ in resolved
        if call["rel_path"] == "outside.py"
    }
    assert {
        name: (row["evidence"], row["receiver_type"], row["target_id"])
        for name, row in external_calls.items()
    } == {
        "getcwd": ("module", "os", None),
        "append": ("builtin", "list", None),
        "join": ("builtin", "str", None),
        "close": ("unknown", None, None),
    }
