"""Helpers for building small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' own columns.
CONFLICTING_COLUMNS = (
    "doc size score kept start end digest keys class_id spans rank length block bytes count new_text a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "12 34 !!",
    "nul\0inside and\x1cseparators\x85here     too　 .",
    "İstanbul ΟΔΟΣ ǅ é ́ ﬁn 😀👩‍👩‍👧 漢字かな Ⅻ ٣",
    "It's <|endoftext|> they'LL <|startoftext|>,<|ENDOFTEXT|>  \n\n two  spaces, a.b ",
]


def generate_text(
    seed, num_words, syllables="ba ce di fo gu la me ni o pu ra se ti vo"
):
    """Generate sentences of random words built from ``syllables``."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def junk(seed):
    """Generate one of four kinds of low-quality text."""
    words = generate_text(seed, 80).split()
    return [
        " ".join([words[1]] * 40 + [words[2]] * 40),
        " ".join(f"{word.upper()}!!" for word in words[:20] * 4),
        " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
        " | ".join(word for word in words if len(word) > 5),
    ][seed % 4]


def replace_random_words(text, seed, num_edits):
    """Return ``text`` after ``num_edits`` random word replacements."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices("qwxyz", k=6))
    return " ".join(words)


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text[, lang[, source]]) rows, plus conflicting columns."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return _with_clashes(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    )


def embeddings(spark, rows, element_type="double"):
    """Create a multi-partition DataFrame from (vec_id, embedding) rows, plus conflicting columns."""
    return _with_clashes(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def with_odd_rows(texts):
    """Return (id, text) rows for ``texts`` and the edge cases, plus a duplicate row and a row with a null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, texts[0])]


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def same_rows(actual, expected):
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def shuffles(df):
    """Return whether the physical plan of ``df`` contains a shuffle."""
    return bool(
        re.search(r"\bExchange ", df._jdf.queryExecution().executedPlan().toString())
    )


def rows_and_tasks(df):
    """Return the collected rows and the number of tasks that produced at least one row."""
    records = df.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("task")
    ).collect()
    return [record.row for record in records], len({record.task for record in records})


def _with_clashes(df):
    return df.withColumns(
        {name: F.lit("clash") for name in CONFLICTING_COLUMNS}
    ).repartition(3)
