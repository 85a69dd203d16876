"""Split XML files into documents by row tag.

A document runs from a start tag to the next end tag. If another start tag or the end of the file
comes first, it ends there and is not ``closed``. Files are split as plain text before parsing, so a
malformed document does not affect the others, and wrapper elements need not be well-formed.

Spark's XML file reader is not used because it assigns each file to a single task regardless of size,
and reports a malformed document with the text of its whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    isnotnull,
    last,
    least,
    left,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from docshred.functions.arrays import evaluate_once
from docshred.functions.encodings import (
    decode_text,
    detect_encoding,
    file_head,
    is_undecodable,
    is_wide_encoding,
)
from docshred.operators.balance import scan_parallelism, scan_tasks
from docshred.operators.parse import parse_documents
from docshred.plans.layout import Element
from docshred.storage import Storage

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024
RECORDS_PER_CHUNK = 4096

_CHUNK_KEY = ("file", "block", "chunk")

# File extensions that Spark decompresses on read.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"


def _pieces(text: Column | str, row_tag: str) -> Column:
    """Split the text at each document start tag, dropping anything before the first one."""
    parts = split(text, rf"<{re.escape(row_tag)}(?=[ \t\r\n>])")
    return F.filter(parts, lambda _, index: index > 0)


def _document_columns(fragment: Column, row_tag: str) -> list[Column]:
    end_tag = f"</{row_tag}>"
    is_closed = fragment.contains(end_tag)
    body = when(
        is_closed, concat(substring_index(fragment, end_tag, 1), lit(end_tag))
    ).otherwise(fragment)
    return [concat(lit(f"<{row_tag}"), body).alias("xml"), is_closed.alias("closed")]


def split_documents(files: DataFrame, content_col: str, row_tag: str) -> DataFrame:
    """Explode a column of file contents into one row per document, with ``position``, ``xml`` and ``closed``."""
    other_cols = [name for name in files.columns if name != content_col]
    fragments = files.select(
        *other_cols,
        posexplode(_pieces(content_col, row_tag)).alias("position", "_piece"),
    )
    return fragments.select(
        *other_cols, "position", *_document_columns(col("_piece"), row_tag)
    )


def _decode_and_split(segments: DataFrame, row_tag: str) -> DataFrame:
    """Decode file segments and split them into documents, offsetting positions by each segment's ``before`` count."""
    text = evaluate_once(decode_text(col("value"), col("encoding")))
    documents = split_documents(
        segments.select("file", "encoding", "before", text.alias("text")),
        "text",
        row_tag,
    )
    return documents.withColumn("position", col("before") + col("position")).drop(
        "before"
    )


def _read_whole_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_size"),
        detect_encoding(file_head(col("value"))).alias("encoding"),
        "value",
    )


def read_records(spark: SparkSession, path: str | list[str], row_tag: str) -> DataFrame:
    """Read files as text records delimited by ``<row_tag``, so no task has to hold a whole file in memory.

    Each record retains its end tag, so the record alone shows whether it is closed.
    """
    return spark.read.text(
        path, lineSep=f"<{row_tag}", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("file_size"),
        col("_metadata.file_block_start").alias("block"),
        "value",
    )


def _summarize_chunks(chunked: DataFrame) -> DataFrame:
    """Return each chunk's file ``encoding``, document offset (``before_chunk``) and whether it starts mid-document.

    A file's first record is never preceded by a start tag, even if it looks like the start of a document.
    """
    file_window = Window.partitionBy("file").orderBy("block", "chunk")
    preceding_chunks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    first_record = struct(
        col("starts").cast("int").alias("starts"), file_head(col("value")).alias("head")
    )
    first_in_file = first("first_record").over(file_window)
    return (
        chunked.groupBy(*_CHUNK_KEY)
        .agg(
            count_if("starts").alias("documents"),
            min_by(first_record, "line").alias("first_record"),
            max_by("leaves_open", when(isnotnull("leaves_open"), col("line"))).alias(
                "leaves_open"
            ),
        )
        .select(
            *_CHUNK_KEY,
            detect_encoding(first_in_file["head"]).alias("encoding"),
            (
                F.sum("documents").over(file_window)
                - col("documents")
                - first_in_file["starts"]
            ).alias("before_chunk"),
            last("leaves_open", ignorenulls=True)
            .over(preceding_chunks)
            .alias("open_before_chunk"),
        )
    )


def records_to_documents(
    records: DataFrame, row_tag: str, chunk_records: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Convert the output of ``read_records`` to documents with the same schema as ``read_documents``.

    Records are shuffled once, in chunks, which distributes a file of any size, compressed or not, evenly across the
    parsing tasks. Documents are numbered within their chunk, and a one-row summary per chunk supplies its starting
    offset. The few documents split at a longer tag with the same prefix are reassembled, as are files in a wide
    encoding, whose tags the reader cannot match.
    """
    value = col("value")
    is_start = col("starts")
    line = col("line")
    chunked = (
        records.select(
            "file", "block", value, monotonically_increasing_id().alias("line")
        )
        .withColumn("chunk", line - line % chunk_records)
        .repartition(scan_parallelism(records), *_CHUNK_KEY)
        .withColumn("starts", left(value, lit(1)).isin(*" \t\r\n>"))
        .withColumn(
            "leaves_open",
            when(value.contains(f"</{row_tag}>"), False).when(is_start, True),
        )
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEY).orderBy("line")
    left_open = last("leaves_open", ignorenulls=True).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_wide = is_wide_encoding(col("encoding"))
    in_open_document = when(is_start, col("leaves_open")).otherwise(
        coalesce("left_open", "open_before_chunk")
    )
    # Use an outer join and block filter pushdown on its results, so all consumers reuse one scan and shuffle.
    positioned = (
        chunked.withColumns(
            {"started": count_if(is_start).over(chunk_window), "left_open": left_open}
        )
        .join(_summarize_chunks(chunked), list(_CHUNK_KEY), "left")
        .withColumn(
            "before",
            evaluate_once(
                when(is_wide, 0).otherwise(col("before_chunk") + col("started") - 1)
            ),
        )
        .withColumn(
            "loose", evaluate_once((is_wide | in_open_document).eqNullSafe(True))
        )
        .filter(col("before") >= 0)
    )
    ordered_values = sort_array(collect_list(struct("block", "line", "value")))["value"]
    fragment_groups = positioned.filter("loose").groupBy("file", "encoding", "before")
    reassembled = fragment_groups.agg(
        array_join(ordered_values, f"<{row_tag}").alias("value")
    )
    segments = (
        positioned.filter(is_start & ~col("loose"))
        .select(reassembled.columns)
        .unionByName(reassembled)
    )
    with_start_tag = when(is_wide, value).otherwise(concat(lit(f"<{row_tag}"), value))
    return _decode_and_split(segments.withColumn("value", with_start_tag), row_tag)


def read_documents(
    spark: SparkSession,
    path: str | list[str],
    row_tag: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read documents from files or folders, with ``file``, ``encoding``, ``position``, ``xml`` and ``closed`` columns.

    Each file is decoded according to its byte order mark or XML declaration; see ``encodings``. Uncompressed files
    up to ``whole_file_bytes`` are read whole without a shuffle. Larger or compressed files are read record by record.
    """
    files = _read_whole_files(spark, path)
    can_read_whole = (col("file_size") <= whole_file_bytes) & ~col("file").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    docs = _decode_and_split(
        files.filter(can_read_whole).withColumn("before", lit(0).cast("bigint")),
        row_tag,
    )
    if scan_tasks(files.filter(~can_read_whole).select("file")) == 0:
        return docs
    return docs.unionByName(
        records_to_documents(
            read_records(spark, path, row_tag).filter(~can_read_whole), row_tag
        )
    )


def parse_closed_documents(documents: DataFrame, layout: Element) -> DataFrame:
    """Parse split documents into a ``doc`` column, which is null unless the document is closed and well-formed."""
    with_closed_xml = documents.withColumn(
        "_closed_xml", when(col("closed"), col("xml"))
    )
    return parse_documents(with_closed_xml, "_closed_xml", layout).drop(
        "_closed_xml", "fault"
    )


def document_status() -> Column:
    """Classify a ``parse_closed_documents`` row as ``loaded``, ``undecodable`` (has invalid bytes) or ``broken``."""
    return (
        when(isnotnull("doc"), "loaded")
        .when(is_undecodable(col("xml")), "undecodable")
        .otherwise("broken")
    )


def list_documents(spark: SparkSession, path: str, row_tag: str) -> DataFrame:
    """List each document's ``file``, ``position``, ``xml`` and ``well_formed`` flag (false if it would be rejected)."""
    parsed = parse_closed_documents(
        read_documents(spark, path, row_tag), Element(row_tag)
    )
    return parsed.select(
        "file", "position", "xml", col("doc").isNotNull().alias("well_formed")
    )


def read_single_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read single-document files as messages with ``message_id``, ``file`` and the decoded ``payload``.

    The ID is a hash of the file's path relative to the source folder, so it is stable if that folder is moved.
    """
    base_path = re.split(r"/[^/]*[*?\[{]", Storage(spark, path).absolute(path))[0]
    path_parts = split("file", "/")
    rel_path = F.slice(
        path_parts,
        least(lit(base_path.count("/") + 2), size(path_parts)),
        size(path_parts),
    )
    payload = evaluate_once(decode_text(col("value"), col("encoding")))
    return _read_whole_files(spark, path).select(
        xxhash64(rel_path).alias("message_id"), "file", payload.alias("payload")
    )
