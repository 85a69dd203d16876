"""Detect an XML file's character encoding from its leading bytes, and decode it losslessly.

Spark's ``decode`` supports few encodings and either fails the task or replaces invalid bytes. The rare input that is
not valid UTF-8 therefore goes through a small Arrow UDF, which escapes each invalid byte as a marker and its hex value.
"""

import codecs
import io
import sys
from contextlib import suppress

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    decode,
    is_valid_utf8,
    lit,
    regexp_extract,
    startswith,
    substring,
    upper,
    when,
)

from docshred.functions.arrow_text import build_string_array

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# XML forbids U+FFFF, so a document containing this marker is rejected as malformed.
INVALID_BYTE = "\uffff\\x"

# Byte order marks (BOMs), then the byte patterns of a leading '<' without a BOM. The first match is used.
_SIGNATURES = {
    b"\xef\xbb\xbf": "UTF-8",
    b"\xff\xfe\x00\x00": "UTF-32",
    b"\x00\x00\xfe\xff": "UTF-32",
    b"\xff\xfe": "UTF-16",
    b"\xfe\xff": "UTF-16",
    b"<\x00": "UTF-16LE",
    b"\x00<": "UTF-16BE",
}
_ENCODING_DECLARATION_PATTERN = (
    r"""\A<\?xml\s[^>]*?\bencoding\s*=\s*["']([A-Za-z][\w.-]*)["']"""
)
_DECLARATION_BYTES = 256
# Decoding a whole file at once uses up to nine times its size in memory.
_DECODE_CHUNK_SIZE = 64 * 1024


def file_head(raw: Column) -> Column:
    """Return the leading bytes of a file that ``detect_encoding`` needs."""
    return substring(raw.cast("binary"), 1, _DECLARATION_BYTES)


def is_wide_encoding(encoding: Column) -> Column:
    """Return true for UTF-16 and UTF-32, where even ASCII characters take multiple bytes."""
    return encoding.rlike(r"\AUTF-?(?:16|32)")


def detect_encoding(head: Column) -> Column:
    """Return the uppercase encoding name from the byte signature, falling back to the XML declaration, then UTF-8.

    A declaration that is readable as single-byte text is ignored if it specifies a wide encoding.
    """
    declared = upper(
        regexp_extract(decode(head, "ISO-8859-1"), _ENCODING_DECLARATION_PATTERN, 1)
    )
    detected = [
        when(startswith(head, lit(signature)), name)
        for signature, name in _SIGNATURES.items()
    ]
    return coalesce(
        *detected,
        when((declared != "") & ~is_wide_encoding(declared), declared),
        lit("UTF-8"),
    )


def _mark_invalid(error: UnicodeDecodeError) -> tuple[str, int]:
    return (
        "".join(
            f"{INVALID_BYTE}{byte:02X}"
            for byte in error.object[error.start : error.end]
        ),
        error.end,
    )


def _transcode_in_chunks(data: pa.Buffer, encoding: str) -> bytearray:
    reader = io.TextIOWrapper(
        pa.BufferReader(data), encoding, "mark-invalid", newline=""
    )
    utf8_bytes = bytearray()
    while chunk := reader.read(_DECODE_CHUNK_SIZE):
        utf8_bytes += chunk.encode()
    return utf8_bytes


def _to_utf8(data: pa.Buffer, encoding: str) -> bytes | bytearray:
    if data.size > _DECODE_CHUNK_SIZE:
        # UTF-16 and UTF-32 without a BOM cannot be decoded incrementally.
        with suppress(LookupError, UnicodeError):
            return _transcode_in_chunks(data, encoding)
    try:
        return str(data, encoding, "mark-invalid").encode()
    except (LookupError, UnicodeError):
        return _transcode_in_chunks(data, "ascii")


def _transcode_batch(raw: pa.Array, encodings: pa.Array) -> pa.Array:
    codecs.register_error("mark-invalid", _mark_invalid)
    pairs = zip(raw, encodings)
    return build_string_array(
        _to_utf8(data.as_buffer(), name.as_py()) if data.is_valid else None
        for data, name in pairs
    )


def decode_text(raw: Column, encoding: Column) -> Column:
    """Decode a string column containing a file's raw bytes. Unknown encodings fall back to ASCII."""
    non_utf8_bytes = when(
        (encoding != "UTF-8") | ~is_valid_utf8(raw), raw.cast("binary")
    )
    return coalesce(
        arrow_udf(_transcode_batch, "string")(non_utf8_bytes, encoding), raw
    )


def is_undecodable(text: Column) -> Column:
    """Return true if ``decode_text`` marked any invalid bytes in this text."""
    return text.contains(INVALID_BYTE)
