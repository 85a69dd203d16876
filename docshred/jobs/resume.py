"""Run a full load that can resume after an interruption, skipping tables that are already committed."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from docshred.operators.balance import (
    NESTED_EXPANSION_FACTOR,
    estimate_shuffle_partitions,
)
from docshred.operators.shred import all_tables, distinct_documents, row_lists
from docshred.plans.policy import POLICY
from docshred.plans.tables import ShredPlan
from docshred.session import small_tasks
from docshred.sinks.parquet import write_table
from docshred.storage import Storage, join
from docshred.workspace import cached, run_concurrently

log = logging.getLogger(__name__)

COMMIT_MARKER = "_RECEIPT.json"
ATTEMPTS = "_attempts"


def _fingerprint(row_lists_df: DataFrame) -> str:
    """Compute an order-independent fingerprint of the set of documents."""
    count, digest = row_lists_df.agg(F.count("*"), bit_xor(xxhash64("doc_key"))).first()
    return f"{count}:{digest}"


def _get_committed_attempt(
    storage: Storage, table_path: str, fingerprint: str
) -> int | None:
    """Return the attempt that wrote the table, if a valid commit marker matches the fingerprint and file count."""
    if not storage.exists(join(table_path, COMMIT_MARKER)):
        return None
    try:
        marker = json.loads(storage.read_text(join(table_path, COMMIT_MARKER)))
    except ValueError:
        return None
    is_committed = marker["input"] == fingerprint and marker["files"] == storage.count(
        table_path, "part-*"
    )
    return marker["attempt"] if is_committed else None


def resume_load(
    requests: DataFrame,
    output: str,
    plan: ShredPlan = POLICY,
    save: Callable[[DataFrame, str, str], None] = write_table,
) -> dict[str, int]:
    """Write the plan's tables that are not yet committed in ``output`` for these requests.

    A table is committed only once its directory has a commit marker with the input fingerprint, so partially
    written tables and tables from a different input are rewritten. Keys depend only on content, which keeps
    tables from different attempts consistent. Returns the attempt number that wrote each table.
    """
    spark = requests.sparkSession
    storage = Storage(spark, output)
    row_lists_df = row_lists(distinct_documents(requests, plan), plan, "doc_key")
    with small_tasks(
        spark, estimate_shuffle_partitions(requests, NESTED_EXPANSION_FACTOR)
    ), cached(row_lists_df, eager=False):
        fingerprint = _fingerprint(row_lists_df)
        tables = all_tables(row_lists_df, plan)
        attempt_by_table = {
            name: _get_committed_attempt(storage, join(output, name), fingerprint)
            for name in tables
        }
        pending_tables = [
            name for name, attempt in attempt_by_table.items() if attempt is None
        ]
        if not pending_tables:
            return attempt_by_table

        attempt = storage.count(join(output, ATTEMPTS), "*") + 1
        storage.write_text(
            join(output, ATTEMPTS, f"{attempt}.json"), json.dumps(pending_tables)
        )
        log.info(
            "attempt %d keeps %d tables and writes %d",
            attempt,
            len(tables) - len(pending_tables),
            len(pending_tables),
        )

        def write_and_commit(name: str) -> None:
            save(tables[name], output, name)
            marker = {
                "attempt": attempt,
                "input": fingerprint,
                "files": storage.count(join(output, name), "part-*"),
            }
            storage.write_text(join(output, name, COMMIT_MARKER), json.dumps(marker))

        run_concurrently(spark, write_and_commit, pending_tables)
    return attempt_by_table | dict.fromkeys(pending_tables, attempt)
