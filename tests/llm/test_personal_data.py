"""Tests for PII rules against reference regexes, and for pattern bootstrapping on a corpus with injected PII.

All addresses, numbers and handles in these tests are synthetic.
"""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from codeloom.llm.mentions import find_mentions
from codeloom.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from codeloom.plans.staging import stage
from tests.llm.corpus import (
    documents,
    generate_text,
    rows_and_tasks,
    same_rows,
    shuffles,
    with_odd_rows,
)


def digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: max(map(int, m.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}
FRAGMENTS = [
    *"a@.-_+ (1)0é\n",
    "a@b.c",
    "1.2",
    "255.",
    "0256",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "0000",
]


def plain_matches(text):
    matches = (
        (kind, m)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if REFERENCE_RULES[kind][1](match[0])
    ]


def planted_corpus():
    lines = [f"Reach me at user{n}@example.org today" for n in range(12)]
    lines += [f"Reach me at: handle_{n}." for n in range(4)]
    lines += [f"Their nickname is handle_{n}, it seems" for n in range(5)]
    lines += [f"see the 10.0.0.{n}" for n in range(8)] + [
        "see the model-77",
        *["see the sea, see the sky"] * 30,
    ]
    lines += [f"Order number A-{n}0042" for n in range(6)] + [
        "And handle_4 wrote",
        "Reach me at noon",
    ]
    return [
        (n, f"{generate_text(n, 12)} {line} {generate_text(n + 100, 12)}")
        for n, line in enumerate(lines)
    ]


def detect_identifiers(spark, **options):
    rows = planted_corpus()
    detections = find_personal_data(documents(spark, rows), **options).collect()
    return sorted(
        rows[r.doc_id][1][s.start : s.end]
        for r in detections
        for s in r.spans
        if s.kind == "identifier"
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes(text):
    assert [mention for mention in find_mentions(text) if mention[0]] == plain_matches(
        text
    )


def test_long_runs_are_scanned_in_linear_time():
    text = " ".join(
        [
            "a" * 300_000 + "@",
            "7" * 300_000,
            "+1" + "(" * 300_000,
            "0" * 9000 + "1.2.3.4",
        ]
    )
    assert [mention[0] for mention in find_mentions(text) if mention[0]] == ["ip"]


def test_returns_rule_matches_for_every_row(spark):
    texts = [
        "😀 é a.b@c.de, 10.1.1.1 or 1.1.1.256",
        "+4222 222 222 222 x",
        generate_text(0, 50_000) + " z@z.zz",
    ]
    rows = [*with_odd_rows(texts), (1, "another text of one id: 8.8.8.8")]
    detections = find_personal_data(documents(spark, rows)).collect()
    same_rows(
        [(r.doc_id, [s[:3] for s in r.spans]) for r in detections],
        [(n, plain_matches(t)) for n, t in rows],
    )


def test_specific_patterns_discover_identifiers_iteratively(spark, as_if_huge):
    assert detect_identifiers(spark, settings=BootstrapConfig(iterations=1)) == sorted(
        [f"handle_{n}" for n in range(4)] * 2
    )
    assert detect_identifiers(spark) == sorted([f"handle_{n}" for n in range(5)] * 2)


def test_custom_seeds_bootstrap_new_patterns(spark):
    seeds_df = spark.createDataFrame(
        [("A-00042",), ("a-10042",), ("A-20042",), (None,)], "value string"
    )
    assert detect_identifiers(spark, seeds=seeds_df)[:7] == [
        *(f"A-{n}0042" for n in range(6)),
        "handle_0",
    ]


def test_redaction_changes_only_detected_spans(spark):
    text = "😀 a.b@c.de, +4222 222 222 222 or x@10.1.1.1."
    redacted_text = "😀 [EMAIL], [PHONE] or [EMAIL]."
    docs = documents(spark, with_odd_rows([text, generate_text(0, 30)]))
    expected_df = documents(spark, with_odd_rows([redacted_text, generate_text(0, 30)]))
    same_rows(redact_personal_data(docs).collect(), expected_df.collect())
    assert redact_personal_data(documents(spark, [])).count() == 0


def test_redacts_rule_matches_without_shuffling_corpus(spark):
    # The email addresses are synthetic.
    docs = stage(documents(spark, [(n, f"user{n}@example.org") for n in range(3000)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    try:
        redacted_df = redact_personal_data(docs)
        assert not shuffles(redacted_df) and {
            row.text for row in redacted_df.collect()
        } == {"[EMAIL]"}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_heavily_duplicated_row_is_processed_across_multiple_tasks(spark, as_if_huge):
    docs = documents(spark, [(None, "ask a@b.c")] * 120).repartition(8)
    detections, num_tasks = rows_and_tasks(find_personal_data(docs))
    assert num_tasks > 1 and detections == [(None, [("email", 4, 9, 1.0)])] * 120
    redacted_rows, num_tasks = rows_and_tasks(redact_personal_data(docs))
    assert (
        num_tasks > 1 and [row.text for row in redacted_rows] == ["ask [EMAIL]"] * 120
    )
