"""Expat-based Arrow UDFs that work around the limitations of Spark's built-in XML parser.

``from_xml`` needs a schema and loses the order of differently named siblings, so it cannot list the
elements of an unknown document. It does not report why parsing failed, and it misparses some unusual
markup; see ``xml_parse``.

Names are kept as written, including namespace prefixes. External entities are never fetched.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from docshred.functions.arrow_text import build_string_array
from docshred.functions.text import WHITE_SPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ELEMENT_POSITION = pa.struct(
    {
        "ordinal": pa.int32(),
        "parent": pa.int32(),
        "depth": pa.int32(),
        "tag": pa.string(),
        "path": pa.string(),
        "path_index": pa.int32(),
        "repeat": pa.bool_(),
        "descendants": pa.int32(),
    }
)
_ATTRIBUTES = pa.map_(pa.string(), pa.string())
ELEMENT = pa.struct(
    [*_ELEMENT_POSITION, ("attributes", _ATTRIBUTES), ("text", pa.string())]
)
_SYNTAX_ERROR = pa.struct(
    {"problem": pa.string(), "line": pa.int32(), "column": pa.int32()}
)


def _as_bytes(texts: pa.Array) -> Iterator[bytes | None]:
    """Lazily convert each string to bytes, so a worker does not hold two copies of the batch in memory.

    Spark does not validate UTF-8. Read as bytes, an invalid string counts as malformed XML instead of raising.
    """
    return (text.as_py() for text in texts.cast(pa.large_binary()))


def _parse(xml):
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(xml, True)
    return builder.close()


def _try_parse_root(xml):
    try:
        return None if xml is None else _parse(xml)
    except expat.ExpatError:
        return None


def parse_roots(texts: pa.Array):
    """Yield the root element of each XML string, or None if it is not well-formed."""
    return map(_try_parse_root, _as_bytes(texts))


def own_text(node):
    text = node.text or ""
    return text + "".join([child.tail or "" for child in node]) if len(node) else text


def _compute_positions(shape, path_depth):
    """Compute each element's position in the tree from (tag, child count) pairs in document order.

    A path is identified by the ordinal of its first element, so this takes linear time apart from building path strings.
    """
    positions = []
    by_path = {}
    stack = [(None, 0, "", None)]
    for ordinal, (tag, child_count) in enumerate(shape):
        parent, depth, prefix, parent_path_id = stack.pop()
        path = prefix + tag if path_depth is None or depth <= path_depth else None
        path_id, path_index, last_parent = by_path.get(
            (parent_path_id, tag), (ordinal, 0, ordinal)
        )
        by_path[parent_path_id, tag] = (path_id, path_index + 1, parent)
        positions.append(
            (ordinal, parent, depth, tag, path, path_index, parent == last_parent)
        )
        stack += [(ordinal, depth + 1, path and path + "/", path_id)] * child_count
    descendant_counts = [0] * len(positions)
    for ordinal, parent, *_ in reversed(positions[1:]):
        descendant_counts[parent] += descendant_counts[ordinal] + 1
    return [(*position, count) for position, count in zip(positions, descendant_counts)]


def flatten_elements(documents: Iterable, path_depth: int | None = None) -> pa.Array:
    """Flatten each document into a list of elements.

    Most documents in a batch share their tree shape with another, so positions are computed once per shape.
    """
    shapes = {}
    shape_ids = []
    attributes = []
    own_texts = []
    for root in documents:
        nodes = [] if root is None else list(root.iter())
        shape = tuple([(node.tag, len(node)) for node in nodes])
        shape_ids.append(shapes.setdefault(shape, len(shapes)))
        attributes += [node.attrib for node in nodes]
        own_texts += [
            text if text.strip(WHITE_SPACE) else None for text in map(own_text, nodes)
        ]
    by_shape = pa.array(
        [_compute_positions(shape, path_depth) or None for shape in shapes],
        pa.list_(_ELEMENT_POSITION),
    )
    positions = by_shape.take(pa.array(shape_ids, pa.int32()))
    fields = [
        *positions.values.flatten(),
        pa.array(attributes, _ATTRIBUTES),
        pa.array(own_texts, pa.string()),
    ]
    elements = pa.StructArray.from_arrays(fields, fields=list(ELEMENT))
    return pa.ListArray.from_arrays(
        positions.offsets, elements, mask=positions.is_null()
    )


def list_elements(xml: Column | str, path_depth: int | None = None) -> Column:
    """Return a document's elements in document order, or null if it is not well-formed.

    Each has its ``ordinal`` in that list, the ordinal of its ``parent``, its ``depth``, its number of
    ``descendants``, its ``tag`` and ``path``, its ``path_index`` among the elements with that path,
    whether it is a ``repeat`` of an earlier sibling's tag, its ``attributes``, and its own untrimmed
    ``text``, which is null if blank.

    Total path length grows quadratically with depth, so paths deeper than the optional ``path_depth`` are null.
    """

    @arrow_udf(from_arrow_type(pa.list_(ELEMENT)))
    def element_lists(texts: pa.Array) -> pa.Array:
        return flatten_elements(parse_roots(texts), path_depth)

    return element_lists(xml)


def _serialize_pruned(node, path, names):
    renamed_attrs = (
        (names.get(f"{path}/@{name}"), value) for name, value in node.items()
    )
    attributes = "".join(
        f" {name}={quoteattr(value)}" for name, value in renamed_attrs if name
    )
    children = "".join(
        _serialize_pruned(child, child_path, names)
        for child in node
        if (child_path := f"{path}/{child.tag}") in names
    )
    text = escape(own_text(node), {"\r": "&#13;"})
    return f"<{names[path]}{attributes}>{text}{children}</{names[path]}>"


def normalize_xml(xml: Column, names: Mapping[str, str]) -> Column:
    """Prune a document to the element and attribute paths in ``names``, rename them and merge each element's text.

    The result is empty if the root is not in ``names``, and null if the document is not well-formed.
    """

    def normalize_document(root):
        if root is None:
            return None
        return (
            _serialize_pruned(root, root.tag, names).encode()
            if root.tag in names
            else b""
        )

    @arrow_udf(from_arrow_type(pa.string()))
    def plain_xml(texts: pa.Array) -> pa.Array:
        return build_string_array(map(normalize_document, parse_roots(texts)))

    return plain_xml(xml)


def _find_syntax_errors(texts: pa.Array) -> pa.Array:
    def find_first_error(text):
        try:
            expat.ParserCreate("utf-8").Parse(text or b"", True)
        except expat.ExpatError as error:
            return expat.ErrorString(error.code), error.lineno, error.offset + 1
        return None

    return pa.array(
        [find_first_error(text) for text in _as_bytes(texts)], _SYNTAX_ERROR
    )


def find_syntax_error(xml: Column | str) -> Column:
    """Return the first syntax error's ``problem`` and 1-based ``line`` and ``column``, or null for well-formed XML."""
    return arrow_udf(_find_syntax_errors, from_arrow_type(_SYNTAX_ERROR))(xml)
