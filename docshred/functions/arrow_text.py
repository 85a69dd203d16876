"""Build string results for Arrow UDFs with low peak memory, since Python workers retain memory between tasks."""

import sys
from array import array
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_string_array(texts: Iterable[bytes | bytearray | None]) -> pa.Array:
    """Build an Arrow string array incrementally from UTF-8 encoded values.

    ``pa.array`` would hold two copies of the data. It also imports pandas, which doubles an idle worker's memory.
    """
    validity = bytearray()
    offsets = array("i", [0])
    data = bytearray()
    for index, text in enumerate(texts):
        if index % 8 == 0:
            validity.append(0)
        if text is not None:
            validity[-1] |= 1 << index % 8
            data += text
        offsets.append(len(data))
    return pa.Array.from_buffers(
        pa.string(), len(offsets) - 1, [*map(pa.py_buffer, (validity, offsets, data))]
    )
