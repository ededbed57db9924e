"""Accuracy tests for language identification and the quality classifier on held-out documents."""

import numpy as np
import pytest

from codeloom.llm import languages, quality, queries
from codeloom.llm.quality_signals import ABSTAIN, BAD, GOOD
from tests.llm.corpus import documents, junk, generate_text, same_rows, with_odd_rows

# Ten synthetic languages, so that the bitmasks need more than one byte.
SYLLABLES = {
    f"l{n}": " ".join(c + v for c in "bdfgklmnprst"[n : n + 3] for v in "aeio")
    for n in range(8)
}
SYLLABLES |= {"greek": "κα λο με νι", "han": "山 川 日 月 木"}


def test_identifies_languages_of_unseen_texts_and_edge_cases(spark):
    greek_quote = generate_text(0, 6, SYLLABLES["greek"])
    train_rows = [
        (n, f"{generate_text(n, 300, syllables)} {greek_quote}", lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(3)
    ]
    train_rows += [
        (7, "zzz", None),
        (8, None, "void"),
        (9, "xyxy", "tie b"),
        (9, "xyxy", "tie a"),
    ]
    model = languages.fit_language_filter(documents(spark, train_rows))
    cases = [
        (generate_text(9, 25, syllables), lang) for lang, syllables in SYLLABLES.items()
    ]
    cases += [
        (greek_quote.upper(), "greek"),
        (greek_quote + generate_text(1, 90_000, SYLLABLES["l3"]), "l3"),
        ("xyxy", "tie a"),
    ]
    cases += [(None, "und"), ("", "und"), ("12 ½ !! \0 😀", "und")]
    rows = [(n, text, "misleading") for n, (text, _) in enumerate(cases)] * 2
    predictions = languages.identify_languages(documents(spark, rows), model).collect()
    same_rows(
        [row[:2] for row in predictions],
        [(n, lang) for n, (_, lang) in enumerate(cases)] * 2,
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    unseen_script_row = languages.identify_languages(
        documents(spark, [(None, "שלום")]), model
    ).first()
    assert (
        unseen_script_row.lang_pred in model.languages and unseen_script_row.score == 0
    )


def test_language_id_corrects_for_saturated_filter_false_positives(spark):
    model = languages.fit_language_filter(
        documents(spark, [(1, "qqq", "crowded"), (2, generate_text(0, 6), "sparse")])
    )
    model.masks[0] |= np.random.default_rng(0).random(model.masks.shape[1]) < 0.93
    prediction = languages.identify_languages(
        documents(spark, [(1, generate_text(1, 2000))]), model
    ).first()
    assert (
        prediction.lang_pred == "sparse"
        and prediction.score < model.false_positive_rates()[0]
    )


def test_language_id_handles_empty_training_set(spark):
    model = languages.fit_language_filter(documents(spark, []))
    same_rows(
        languages.identify_languages(documents(spark, [(1, "words")]), model).collect(),
        [(1, "und", 0.0)],
    )
    assert languages.identify_languages(documents(spark, []), model).count() == 0


def test_language_id_accuracy_on_held_out_sample(spark, samples):
    sf_dir = str(samples / "sf0.01")
    predictions_df = queries.document_languages(spark, sf_dir).join(
        queries.read_documents(spark, sf_dir), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = quality.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), ["junk"] * 5
    )
    assert model.shares[0] == pytest.approx(0.7, abs=0.02)
    assert [*(1 - model.alarm_rates[0]), *model.alarm_rates[1]] == pytest.approx(
        [*accuracies] * 2, abs=0.03
    )


def test_quality_model_separates_unseen_junk_from_prose(spark):
    train_rows = with_odd_rows(
        [*(generate_text(n, 20 + 3 * n) for n in range(200)), *map(junk, range(60))]
    )
    model = quality.fit_quality_model(documents(spark, train_rows), sample_size=200)
    good_texts = [
        *(
            generate_text(n, 100, syllables)
            for n, syllables in enumerate(SYLLABLES.values())
        ),
        generate_text(0, 70_000),
    ]
    # The phone number and IP address are synthetic.
    good_texts += ["So.", "Call +1 (555) 010-0000 or see 10.0.0.1."]
    rows = [
        *enumerate([*good_texts, *map(junk, range(100, 112)), None, "", "1 2 3"]),
        (0, good_texts[0]),
        (None, good_texts[1]),
    ]
    docs = documents(spark, rows)
    scores = quality.score_quality(docs, model).collect()
    same_rows(
        [(row.doc_id, row.kept) for row in scores],
        [(n, text in good_texts) for n, text in rows],
    )
    same_rows(
        quality.drop_low_quality(docs, model).collect(),
        [row for row in docs.collect() if row.text in good_texts],
    )


@pytest.mark.parametrize("count", [0, 1, 80])
def test_quality_filter_keeps_all_rows_of_clean_corpus(spark, count):
    docs = documents(spark, [(n, generate_text(n, 3 + 5 * n)) for n in range(count)])
    assert (
        quality.drop_low_quality(docs, quality.fit_quality_model(docs)).count() == count
    )


def test_quality_scores_agree_with_held_out_labels(spark, samples):
    labels_df = spark.read.parquet(str(samples / "sf0.01" / "labels.parquet"))
    scored_df = queries.quality_scores(spark, str(samples / "sf0.01")).join(
        labels_df, "doc_id"
    )
    mean_score_by_label = dict(
        scored_df.groupBy("quality").agg({"score": "avg"}).collect()
    )
    assert mean_score_by_label[1] > 0.95 and mean_score_by_label[0] < 0.15
