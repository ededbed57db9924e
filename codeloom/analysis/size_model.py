"""Predict a file's graph element count from its manifest entry, before parsing it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeloom.operators.metadata import generation_documents
from codeloom.plans.staging import stage_measured
from codeloom.sources.outputs import Output, write_summary

# Sizes span many orders of magnitude, so use a log-log regression to keep a few huge files from
# dominating the fit. Short files are mostly imports and get a separate slope.
SHORT_FILE_BYTES = 512
_FEATURES = f"""array(
    log1p(greatest(size_bytes, 0)),
    log1p(greatest(size_bytes, {SHORT_FILE_BYTES})),
    double(endswith(rel_path, '__init__.py')))"""


def label_entries(entries: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each entry's ``actual`` graph size, if known, and hold out a 25% test split by file id."""
    graph_sizes = generation_documents(documents).selectExpr(
        "file_id",
        "file_hash AS content_hash",
        "bigint(doc_nodes) + doc_edges AS actual",
    )
    split_expr = """CASE
        WHEN actual IS NULL THEN 'unlabelled'
        WHEN file_id RLIKE '^[0-3]' THEN 'test'
        ELSE 'train' END"""
    return entries.join(graph_sizes, ["file_id", "content_hash"], "left").selectExpr(
        "rel_path", "size_bytes", f"{split_expr} AS split_name", "actual"
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit the model to labelled entries and save it."""
    training_data = _with_features(examples).selectExpr(
        "features", "ln(greatest(actual, 1)) AS label"
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(training_data)
    with Output(examples.sparkSession, model_path).new_version() as version:
        model.save(version.path)


def predict(entries: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted`` column using the saved model, rounded for reproducibility across runs."""
    model = LinearRegressionModel.load(
        Output(entries.sparkSession, model_path).current_path()
    )
    return model.transform(_with_features(entries)).selectExpr(
        *entries.columns,
        "bround(exp(least(greatest(prediction, 0), 40)), 3) AS predicted",
    )


def learn_graph_sizes(entries: DataFrame, documents: DataFrame, path: str) -> DataFrame:
    """Train the model, score every entry, and report the test error against a constant baseline."""
    labelled = stage_measured(
        label_entries(entries, documents),
        "count_if(split_name = 'train') AS train_files",
        "count_if(split_name = 'test') AS test_files",
        "percentile_approx(if(split_name = 'train', actual, NULL), 0.5) AS train_median",
    )
    if labelled.metrics["train_files"]:
        train(labelled.rows.filter("split_name = 'train'"), f"{path}/model")
        predictions = predict(labelled.rows, f"{path}/model")
    else:
        predictions = labelled.rows.selectExpr("*", "1D AS predicted")

    baseline = labelled.metrics["train_median"] or 1
    errors = predictions.filter("split_name = 'test'").selectExpr(
        "percentile_approx(abs(actual - predicted), 0.5) AS median_error",
        f"percentile_approx(abs(actual - ({baseline})), 0.5) AS median_error_of_constant",
    )
    write_summary(
        entries.sparkSession,
        labelled.metrics | errors.first().asDict(),
        f"{path}/report",
    )
    return predictions.drop("size_bytes")


def _with_features(entries: DataFrame) -> DataFrame:
    return entries.withColumn("features", array_to_vector(F.expr(_FEATURES)))
