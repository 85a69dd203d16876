"""Compare Spark results with rows from DuckDB or plain Python, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _row_counts(result) -> Counter:
    rows = collect_rows(result) if isinstance(result, DataFrame | pa.Table) else result
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(actual, expected) -> None:
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus: {extra[:3]!r:.900}\n{len(missing)} missing: {missing[:3]!r:.900}"
        )


def written_rows(path: Path) -> list[dict]:
    """Read the rows of a Parquet directory without Spark."""
    return pq.read_table(path).to_pylist()


def parquet_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
        if path.is_file()
    }


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt Parquet files written by a test, so that any job that still reads them fails."""
    chars_written = [
        path.write_text("made up for the test, and no Parquet") for path in files
    ]
    assert chars_written


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]
