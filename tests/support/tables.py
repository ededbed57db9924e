"""Helpers to read and write Parquet tables without Spark and to compare results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from codeloom.sources.schemas import DOCUMENT, EDGE_COUNT_COLUMNS
from codeloom.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    DOCUMENT["edge_counts"]: pa.struct(
        dict.fromkeys(EDGE_COUNT_COLUMNS.values(), pa.int32())
    ),
}


def load_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def save_rows(data_dir, table_name: str, rows: list[dict], files: int = 1) -> None:
    """Append ``rows`` to a table, round-robin across new files so they are not read in offset order."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    existing_file_count = len(list(table_dir.iterdir()))
    for i in range(files):
        part = pa.Table.from_pylist(rows[i::files], schema)
        pq.write_table(part, table_dir / f"part-{existing_file_count + i}.parquet")


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for rel_path, content in files.items():
        (root / rel_path).parent.mkdir(parents=True, exist_ok=True)
        (root / rel_path).write_bytes(content)
    return str(root)


def create_source_files_df(spark, files: dict[str, bytes]):
    return create_df(spark, list(files.items()), "rel_path string, file_bytes binary")


def create_df(spark, rows: list[tuple], schema: str):
    """Create a small DataFrame via Arrow so that reading it requires no Python workers."""
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)
    )


def run_sql(data_dir, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table().to_pylist()


def collect_rows(result) -> list[dict]:
    return result if isinstance(result, list) else result.toArrow().to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, rows and duplicate counts match, ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, collect_rows(rows)))
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}\n"
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def select_columns(rows, *columns: str) -> list[dict]:
    return [{name: row.get(name) for name in columns} for row in rows]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _normalize_value(item)) for name, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return f"{value:.9g}" if isinstance(value, float) else value
