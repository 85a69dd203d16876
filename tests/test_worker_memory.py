"""Check that Python workers keep memory usage low when reading XML files."""

import subprocess
import sys
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from docshred.functions.encodings import INVALID_BYTE, _transcode_batch
from docshred.functions.xml_tree import normalize_xml

# The odd length makes chunk boundaries fall inside multibyte characters and CRLF sequences.
LINE = "aé€𝄞中\r\n" + "x" * 30
LINE_COUNT = 100_000

WORKER_SCRIPT = """
import pickle, sys
result = pickle.load(sys.stdin.buffer)()
result.validate(full=True)
pickle.dump((result.to_pylist(), "pandas" in sys.modules), sys.stdout.buffer)
"""


def run_in_fresh_worker(func) -> tuple[list, bool]:
    """Run `func` in a new Python process and return its Arrow array as a list and whether pandas was imported."""
    command = [sys.executable, "-c", WORKER_SCRIPT]
    return cloudpickle.loads(
        subprocess.check_output(command, input=cloudpickle.dumps(func), timeout=120)
    )


# The invalid trailing byte in each file is synthetic.
@pytest.mark.parametrize(
    ("encoding", "damage"),
    [("UTF-8", 0xE2), ("UTF-16", 0x3C), ("UTF-32", 0), ("GB18030", 0x81)],
)
@pytest.mark.parametrize("files", [1, 200])
def test_decoding_is_lossless_with_bounded_peak_memory(encoding, damage, files):
    text = LINE * (LINE_COUNT // files)
    raw = pa.array([None, b"", *[text.encode(encoding) + bytes([damage])] * files])
    encodings = pa.array([encoding] * len(raw))
    tracemalloc.start()
    try:
        decoded = _transcode_batch(raw, encodings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert decoded.equals(
        pa.array([None, "", *[f"{text}{INVALID_BYTE}{damage:02X}"] * files])
    )
    assert peak_bytes < decoded.nbytes * (1.5 + 1 / files)


def test_decoding_does_not_import_pandas():
    raw = pa.array([None, b"\xe9", b""] * 7)
    encodings = pa.array(["ISO-8859-1"] * 21)
    assert run_in_fresh_worker(partial(_transcode_batch, raw, encodings)) == (
        [None, "é", ""] * 7,
        False,
    )


def test_xml_normalization_does_not_import_pandas(monkeypatch):
    def defer_udf(func):
        return lambda texts: partial(func, texts)

    monkeypatch.setattr(F, "arrow_udf", lambda _: defer_udf)
    deferred_call = normalize_xml(
        pa.array([None, "<a>é<!---->e</a>", "<b/>", "<a>"] * 5), {"a": "a"}
    )
    assert run_in_fresh_worker(deferred_call) == (
        [None, "<a>ée</a>", "", None] * 5,
        False,
    )
