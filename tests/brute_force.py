"""Pure-Python reference implementations of the XML queries, computed per document with a DOM parser."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from functools import cache
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

from tests.compare import table

ROOT_TAG = "PersAutoPolicyModRq"
XML_WHITESPACE = " \t\r\n"
CHILD_TAGS = {
    ROOT_TAG: ["RequId", "TransactionRequestDt", "TransactionEffectiveDt", "Producer"],
    "Producer": ["ItemIdInfo", "GeneralPartyInfo", "ProducerInfo"],
    "ItemIdInfo": ["AgencyId", "InsurerId"],
    "GeneralPartyInfo": ["NameInfo"],
    "NameInfo": ["CommlName", "TaxIdentity"],
    "CommlName": ["CommercialName"],
    "TaxIdentity": ["TaxIdTypeCd", "TaxId"],
    "ProducerInfo": ["ContractNumber", "ProducerSubCode"],
}
REPEATED_TAGS = {"Producer", "NameInfo", "ProducerInfo"}
SECTION_PATHS = {
    "Producer": "Producer",
    "ItemIdInfo": "Producer/ItemIdInfo",
    "GeneralPartyInfo": "Producer/GeneralPartyInfo",
    "NameInfo": "Producer/GeneralPartyInfo/NameInfo",
    "ProducerInfo": "Producer/ProducerInfo",
}


@dataclass(eq=False)
class Node:
    tag: str
    path: str
    parent: "Node | None"
    attributes: dict
    text: str
    children: list = field(default_factory=list)

    def walk(self):
        yield self
        for child in self.children:
            yield from child.walk()

    def find(self, path):
        return [node for node in self.walk() if node.path == f"{self.path}/{path}"]

    def values(self):
        """Yield (parent, path, text) for each element and attribute in this subtree."""
        for node in self.walk():
            yield node.parent, node.path, node.text
            yield from (
                (node, f"{node.path}/@{name}", value)
                for name, value in node.attributes.items()
            )

    def paths(self):
        return {path for _, path, _ in self.values()}


@cache
def parse(xml):
    def to_node(dom, parent):
        text = "".join(
            part.data
            for part in dom.childNodes
            if part.nodeType in (dom.TEXT_NODE, dom.CDATA_SECTION_NODE)
        )
        path = f"{parent.path}/{dom.tagName}" if parent else dom.tagName
        node = Node(dom.tagName, path, parent, dict(dom.attributes.items()), text)
        node.children = [
            to_node(child, node)
            for child in dom.childNodes
            if child.nodeType == dom.ELEMENT_NODE
        ]
        return node

    try:
        return to_node(
            expatbuilder.parseString(xml or "", namespaces=False).documentElement, None
        )
    except ExpatError:
        return None


def clean(text):
    return (text or "").strip(XML_WHITESPACE) or None


def real_day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def sha1(text):
    return hashlib.sha1(text.encode()).hexdigest()


def to_json(value):
    def drop_nulls(item):
        if isinstance(item, dict):
            return {
                name: drop_nulls(member)
                for name, member in item.items()
                if member is not None
            }
        return (
            [drop_nulls(member) for member in item] if isinstance(item, list) else item
        )

    text = json.dumps(
        drop_nulls(value), separators=(",", ":"), ensure_ascii=False, default=str
    )
    # Spark and DuckDB escape control characters with uppercase hex digits; Python uses lowercase.
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda match: f"\\u{match[1].upper()}" if match[1] else match[0],
        text,
    )


def to_typed_value(node):
    if node.tag == "RequId":
        return clean(node.text)
    if node.tag not in CHILD_TAGS:
        value = (
            real_day(clean(node.text)) if node.tag.endswith("Dt") else clean(node.text)
        )
        return {"_VALUE": value, "_id": node.attributes.get("id")}
    struct = {} if node.tag == ROOT_TAG else {"_id": node.attributes.get("id")}
    for tag in CHILD_TAGS[node.tag]:
        values = [to_typed_value(child) for child in node.children if child.tag == tag]
        struct[tag] = (
            None if not values else values if tag in REPEATED_TAGS else values[0]
        )
    return struct


def doc_json(doc, **extra_fields):
    field_order = (
        "TransactionEffectiveDt",
        "TransactionRequestDt",
        "RequId",
        "Producer",
    )
    return to_json({name: doc[name] for name in field_order} | extra_fields)


def request_key(root):
    return sha1(doc_json(to_typed_value(root)))


def table_rows(doc, root_key):
    """Shred a document into rows of the eight tables, each as (table, key, parent key, root key, JSON values)."""

    def shred(tag, struct, name, key, parent_key):
        values = {f"{tag}_id": struct.get("_id")}
        for leaf in (child for child in CHILD_TAGS[tag] if child not in CHILD_TAGS):
            value = (
                {"_VALUE": struct[leaf]} if leaf == "RequId" else struct.get(leaf) or {}
            )
            values |= {leaf: value.get("_VALUE"), f"{leaf}_id": value.get("_id")}
        yield name.replace(
            "NameInfo_Tax", "NameInfo_CommlName_Tax"
        ), key, parent_key, root_key, to_json(values)
        for child in (child for child in CHILD_TAGS[tag] if child in CHILD_TAGS):
            for pos, item in (
                enumerate(struct[child] or [])
                if child in REPEATED_TAGS
                else [(None, struct[child])]
            ):
                if item is not None or child == "CommlName":
                    child_key = sha1(to_json({"parent": key, "pos": pos, "elem": item}))
                    yield from shred(
                        child, item or {}, f"{name}_{child}", child_key, key
                    )

    return list(shred(ROOT_TAG, doc, f"TABLE_{ROOT_TAG}", root_key, None))


def split(content):
    """Yield (text, root) for each document in a file; root is None if the document is malformed."""
    starts = [
        match.start()
        for match in re.finditer(f"<{ROOT_TAG}[{XML_WHITESPACE}>]", content)
    ]
    for start, stop in zip(starts, [*starts[1:], len(content)]):
        text, end_tag, _ = content[start:stop].partition(f"</{ROOT_TAG}>")
        yield text + end_tag, parse(text + end_tag) if end_tag else None


def read_valid_deliveries(data_dir):
    parsed = [
        (row, parse(row["payload"])) for row in table(data_dir, "policy_messages")
    ]
    return [(row, root) for row, root in parsed if root and root.tag == ROOT_TAG]


def read_unique_messages(data_dir):
    by_id = {row["message_id"]: row for row in table(data_dir, "policy_messages")}
    return [(row, parse(row["payload"])) for row in by_id.values()]


def read_valid_messages(data_dir):
    return [
        (row, root)
        for row, root in read_unique_messages(data_dir)
        if root and root.tag == ROOT_TAG
    ]


def read_uploaded_documents(data_dir):
    uploads = table(data_dir, "message_files")
    return [
        (row, pos, root)
        for row in uploads
        for pos, (_, root) in enumerate(split(row["content"]))
        if root
    ]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def arrival(row):
    return row["received_at"], row["message_id"]


def get_date(doc, tag):
    return (doc[tag] or {}).get("_VALUE")


def collect_tag_texts(value, tag):
    """Yield the trimmed, non-blank text of each occurrence of ``tag`` in a nested value."""
    if isinstance(value, dict) and tag in value:
        leaf = value[tag]
        yield from filter(
            None, [clean(leaf["_VALUE"] if isinstance(leaf, dict) else leaf)]
        )
    elif isinstance(value, dict | list):
        for member in value.values() if isinstance(value, dict) else value:
            yield from collect_tag_texts(member, tag)


def parse_messages(data_dir):
    for row, root in read_valid_messages(data_dir):
        doc = to_typed_value(root)
        dates = get_date(doc, "TransactionRequestDt"), get_date(
            doc, "TransactionEffectiveDt"
        )
        yield row["message_id"], doc["RequId"], *dates, doc_json(doc)


def split_message_files(data_dir):
    for row in table(data_dir, "message_files"):
        for pos, (text, root) in enumerate(split(row["content"])):
            yield row["file_id"], pos, text, root is not None


def shred_files_to_tables(data_dir):
    return {
        row
        for _, _, root in read_uploaded_documents(data_dir)
        for row in table_rows(to_typed_value(root), request_key(root))
    }


def dedup_messages(data_dir):
    for key, deliveries in group_by_key(
        (request_key(root), row) for row, root in read_valid_deliveries(data_dir)
    ).items():
        first = min(deliveries, key=arrival)
        last = max(deliveries, key=arrival)
        distinct_counts = [
            len({row[column] for row in deliveries})
            for column in ("message_id", "payload")
        ]
        time_range = first["received_at"], last["received_at"]
        yield key, first["message_id"], first["sender_id"], *time_range, len(
            deliveries
        ), *distinct_counts


def reconcile_feeds(data_dir):
    queue_keys = group_by_key(
        (to_typed_value(root)["RequId"], request_key(root))
        for _, root in read_valid_messages(data_dir)
    )
    file_keys = group_by_key(
        (to_typed_value(root)["RequId"], request_key(root))
        for _, _, root in read_uploaded_documents(data_dir)
    )
    for requ_id in {*queue_keys, *file_keys} - {None}:
        a = set(queue_keys[requ_id])
        b = set(file_keys[requ_id])
        conditions = {
            "queue_only": not b,
            "files_only": not a,
            "same": a == b,
            "overlap": a & b,
            "different": True,
        }
        yield requ_id, len(a), len(b), len(a & b), next(
            name for name, is_met in conditions.items() if is_met
        )


def rekey_after_schema_change(data_dir):
    key_mappings = set()
    for _, root in read_valid_messages(data_dir):
        doc = to_typed_value(root)
        remark = next((clean(node.text) for node in root.find("Remark")), None)
        for old, new in zip(
            table_rows(doc, request_key(root)),
            table_rows(doc, sha1(doc_json(doc, Remark=remark))),
        ):
            key_mappings.add((old[0], old[1], new[1], old[1] != new[1]))
    return key_mappings


def quarantine_bad_messages(data_dir):
    delivery_counts = Counter(
        row["message_id"] for row in table(data_dir, "policy_messages")
    )
    for row, root in read_unique_messages(data_dir):
        if root is None or root.tag != ROOT_TAG:
            status = (
                "wrong_root"
                if root
                else "malformed" if clean(row["payload"]) else "empty"
            )
        else:
            raw_dates = [
                clean(node.text)
                for tag in CHILD_TAGS[ROOT_TAG][1:3]
                for node in root.find(tag)[:1]
            ]
            status = (
                "bad_date"
                if any(text and not real_day(text) for text in raw_dates)
                else "ok"
            )
        payload_bytes = None if row["payload"] is None else len(row["payload"].encode())
        yield row["message_id"], row["sender_id"], status, delivery_counts[
            row["message_id"]
        ], payload_bytes


def trace_broken_messages(data_dir):
    arrival_times = group_by_key(
        (to_typed_value(root)["RequId"], row["received_at"])
        for row, root in read_valid_messages(data_dir)
    )
    for row, root in read_unique_messages(data_dir):
        if root is None and clean(row["payload"]):
            match = re.search(r"<RequId(\s[^<>]*)?>([^<&]*)</RequId>", row["payload"])
            requ_id = clean(match and match[2])
            conditions = {
                "unidentified": requ_id is None,
                "lost": not arrival_times[requ_id],
                "resent": any(
                    received_at >= row["received_at"]
                    for received_at in arrival_times[requ_id]
                ),
                "only_earlier": True,
            }
            yield row["message_id"], row["sender_id"], requ_id, next(
                name for name, is_met in conditions.items() if is_met
            )


def accept_whole_files(data_dir):
    seen_contents, loaded_keys = set(), set()
    for row in sorted(
        table(data_dir, "message_files"),
        key=lambda row: (row["landed_at"], row["file_id"]),
    ):
        roots = [root for _, root in split(row["content"])]
        conditions = {
            "empty": not roots,
            "rejected": None in roots,
            "repeat": row["content"] in seen_contents,
            "loaded": True,
        }
        status = next(name for name, is_met in conditions.items() if is_met)
        new_keys = (
            {request_key(root) for root in roots} - loaded_keys
            if status == "loaded"
            else set()
        )
        seen_contents.add(row["content"])
        loaded_keys |= new_keys
        yield row["file_id"], row["file_name"], status, len(roots), roots.count(
            None
        ), len(new_keys)


def element_table(data_dir):
    for row, root in read_unique_messages(data_dir):
        ordinals = {
            node: ordinal for ordinal, node in enumerate(root.walk() if root else [])
        }
        for node, ordinal in ordinals.items():
            location = (
                ordinal,
                ordinals.get(node.parent),
                node.path.count("/"),
                node.path,
            )
            yield row["message_id"], *location, node.attributes.get("id"), clean(
                node.text
            ), len(list(node.walk())) - 1


def plain(node):
    escaped = {
        name: escape(value, {'"': "&quot;"}) for name, value in node.attributes.items()
    }
    attributes = "".join(f' {name}="{escaped[name]}"' for name in sorted(escaped))
    content = escape(node.text.strip(XML_WHITESPACE)) + "".join(
        map(plain, node.children)
    )
    return f"<{node.tag}{attributes}>{content}</{node.tag}>"


def chained_element_keys(data_dir):
    for row, root in read_valid_messages(data_dir):
        keys = {}
        for ordinal, node in enumerate(root.walk()):
            keys[node] = sha1(keys.get(node.parent, "") + plain(node))
            yield row["message_id"], ordinal, node.tag, keys.get(node.parent), keys[
                node
            ]


def flatten_to_cells(nodes, text=lambda x: x):
    for node in nodes:
        yield from (
            (f"{node.tag}_{name}", value) for name, value in node.attributes.items()
        )
        if clean(node.text):
            yield node.tag, text(node.text)


def flatten_collisions(data_dir):
    values_by_column = defaultdict(list)
    for _, root in read_valid_messages(data_dir):
        for section in ("Producer", "ItemIdInfo", "NameInfo", "ProducerInfo"):
            for node in root.find(SECTION_PATHS[section]):
                for column, values in group_by_key(
                    flatten_to_cells(node.walk(), clean)
                ).items():
                    values_by_column[section, column].append(values)
    for key, subtrees in values_by_column.items():
        num_collisions = sum(len(v) > 1 for v in subtrees)
        num_conflicts = sum(len(set(v)) > 1 for v in subtrees)
        yield *key, len(subtrees), num_collisions, num_conflicts, max(
            map(len, subtrees)
        )


def dynamic_rows(root):
    """Yield (section, ordinal, element, cells) for each row of a document's dynamic tables, parents first."""
    tax_tags = {"TaxIdentity", "TaxIdTypeCd", "TaxId"}
    header = [node for tag in CHILD_TAGS[ROOT_TAG][:3] for node in root.find(tag)[:1]]
    yield ROOT_TAG, 0, root, dict(
        flatten_to_cells(node for node in root.children if node in header)
    )
    for tag, path in SECTION_PATHS.items():
        for ordinal, node in enumerate(root.find(path)):
            yield tag, ordinal, node, dict(
                flatten_to_cells(
                    node.walk() if tag in ("ItemIdInfo", "ProducerInfo") else [node]
                )
            )
    for ordinal, name_info in enumerate(root.find(SECTION_PATHS["NameInfo"])):
        excluded_tags = {"NameInfo", *tax_tags}
        yield "CommlName", ordinal, name_info, dict(
            flatten_to_cells(
                node for node in name_info.walk() if node.tag not in excluded_tags
            )
        )
        if cells := dict(
            flatten_to_cells(node for node in name_info.walk() if node.tag in tax_tags)
        ):
            yield "TaxIdentity", ordinal, name_info, cells


def shred_documents_dynamic(data_dir):
    for row, root in read_valid_messages(data_dir):
        for section, ordinal, _, cells in dynamic_rows(root):
            yield from (
                (row["message_id"], section, ordinal, *cell) for cell in cells.items()
            )


def evolve_dynamic_tables(data_dir):
    for root_key, messages in group_by_key(
        (sha1(plain(root)), (row, root)) for row, root in read_valid_messages(data_dir)
    ).items():
        row, root = min(messages, key=lambda message: arrival(message[0]))
        quarter_start = date(
            row["received_at"].year, (row["received_at"].month - 1) // 3 * 3 + 1, 1
        )
        keys = {}
        for section, ordinal, node, cells in dynamic_rows(root):
            parent_key = keys.get(node, keys.get(node.parent))
            key = (
                sha1(f"{parent_key}{ordinal}{plain(node)}") if parent_key else root_key
            )
            keys.setdefault(node, key)
            yield section, key, parent_key, root_key, ordinal, quarter_start, to_json(
                dict(sorted(cells.items()))
            )


def shred_by_table_spec(data_dir):
    def extract_text(node):
        return clean(node.text), None

    def extract_site(node):
        return node.attributes.get("use"), next(
            (clean(zone.text) for zone in node.find("ZoneCd")), None
        )

    party_path = SECTION_PATHS["GeneralPartyInfo"]
    table_specs = [
        ("party", party_path, None, lambda node: (node.attributes.get("id"), None)),
        ("site", f"{party_path}/Site", party_path, extract_site),
        ("site_line", f"{party_path}/Site/Line", f"{party_path}/Site", extract_text),
        (
            "name_alias",
            f"{party_path}/NameInfo/CommlName/Alias",
            party_path,
            extract_text,
        ),
        ("remark", "Remark", None, extract_text),
    ]
    for row, root in read_valid_messages(data_dir):
        for name, path, parent_path, extract_values in table_specs:
            for ordinal, node in enumerate(root.find(path)):
                parent_ordinals = (
                    pos
                    for pos, parent in enumerate(root.find(parent_path))
                    if node in parent.walk()
                )
                yield name, row["message_id"], ordinal, next(
                    parent_ordinals, None
                ), *extract_values(node)


def value_type(texts):
    integer_pattern = "-?(0|[1-9][0-9]{0,17})"
    type_checks = {
        "none": lambda text: False,
        "boolean": lambda text: text in ("true", "false"),
        "bigint": lambda text: re.fullmatch(integer_pattern, text),
        "double": lambda text: re.fullmatch(rf"{integer_pattern}(\.[0-9]+)?", text),
        "date": real_day,
    }
    return next(
        (name for name, predicate in type_checks.items() if all(map(predicate, texts))),
        "string",
    )


def infer_message_schema(data_dir):
    by_path = group_by_key(
        (path, (root, parent, clean(text)))
        for root in map(_copy_message_tree, read_valid_messages(data_dir))
        for parent, path, text in root.values()
    )
    for path, instances in list(by_path.items()):
        roots, parents, texts = zip(*instances)
        is_nested = "/" in path
        num_parents = len(set(parents))
        cardinality = is_nested and num_parents < len(
            instances
        ), is_nested and num_parents < len(by_path[path.rpartition("/")[0]])
        yield path, len(set(roots)), len(instances), *cardinality, value_type(
            [text for text in texts if text]
        )


def _copy_message_tree(message):
    """Reparse a payload, bypassing the cache so that identical payloads count as separate trees."""
    return parse.__wrapped__(message[0]["payload"])


def find_unmapped(node):
    for name in node.attributes:
        if name != "id" or node.tag in (ROOT_TAG, "RequId"):
            yield f"{node.path}/@{name}", "unknown_attribute"
    seen = set()
    for child in node.children:
        if child.tag not in CHILD_TAGS.get(node.tag, []):
            yield child.path, "unknown_element"
        elif child.tag in seen - REPEATED_TAGS:
            yield child.path, "surplus"
        else:
            yield from find_unmapped(child)
        seen.add(child.tag)


def unmapped_content(data_dir):
    for row, root in read_valid_messages(data_dir):
        yield from (
            (row["message_id"], *finding, count)
            for finding, count in Counter(find_unmapped(root)).items()
        )


def schema_drift_by_month(data_dir):
    by_month = group_by_key(
        (row["received_at"].date().replace(day=1), root)
        for row, root in read_valid_messages(data_dir)
    )
    prev_ratios = None
    for month in sorted(by_month):
        counts = Counter(path for root in by_month[month] for path in root.paths())
        ratios = {path: count / len(by_month[month]) for path, count in counts.items()}
        for path in {*counts, *(prev_ratios or {})}:
            known_path_change = "kept" if counts[path] else "vanished"
            change = (
                "initial"
                if not prev_ratios
                else "appeared" if path not in prev_ratios else known_path_change
            )
            yield month, path, counts[path], ratios.get(
                path, 0.0
            ), prev_ratios and prev_ratios.get(path, 0.0), change
        prev_ratios = ratios


def message_shapes(data_dir):
    for paths, rows in group_by_key(
        (tuple(sorted(root.paths())), row)
        for row, root in read_unique_messages(data_dir)
        if root
    ).items():
        senders = {row["sender_id"] for row in rows} - {None}
        example_id = min(row["message_id"] for row in rows)
        yield sha1(" ".join(paths)), paths[0], len(paths), len(rows), len(
            senders
        ), example_id


def unusual_message_scores(data_dir):
    cutoff = datetime(2025, 7, 1, tzinfo=UTC)
    since_cutoff = group_by_key(
        (row["received_at"] >= cutoff, (row, root))
        for row, root in read_valid_messages(data_dir)
    )
    counts = Counter(path for _, root in since_cutoff[False] for path in root.paths())
    for row, root in since_cutoff[True]:
        paths = root.paths()
        probabilities = {
            path: (counts[path] + 1) / (len(since_cutoff[False]) + 2)
            for path in {*paths, *counts}
        }
        score = sum(
            -math.log(prob if path in paths else 1 - prob)
            for path, prob in probabilities.items()
        )
        yield row["message_id"], score, len(paths - set(counts)), min(
            paths, key=lambda path: (counts[path], path)
        )


def stream_latest_requests(data_dir):
    versions = group_by_key(
        (
            to_typed_value(root)["RequId"],
            (row["sent_at"] or row["received_at"], row["message_id"], root),
        )
        for row, root in read_valid_messages(data_dir)
    )
    for requ_id in set(versions) - {None}:
        version_at, message_id, root = max(versions[requ_id])
        yield requ_id, message_id, version_at, request_key(root), get_date(
            to_typed_value(root), "TransactionEffectiveDt"
        )


def stream_intake_by_day(data_dir):
    def compute_metrics(row, root):
        is_late = bool(row["sent_at"]) and row["received_at"] - row[
            "sent_at"
        ] > timedelta(hours=1)
        key = (row["sent_at"] or row["received_at"]).date(), (
            -1 if row["sender_id"] is None else row["sender_id"]
        )
        return key, (
            1,
            not root or root.tag != ROOT_TAG,
            is_late,
            len((row["payload"] or "").encode()),
        )

    by_day_and_sender = group_by_key(
        compute_metrics(*message) for message in read_unique_messages(data_dir)
    )
    return [
        (*key, *map(sum, zip(*metrics))) for key, metrics in by_day_and_sender.items()
    ]


def stream_unmapped_alerts(data_dir):
    rows_by_finding = group_by_key(
        (finding, row)
        for row, root in read_valid_messages(data_dir)
        for finding in find_unmapped(root)
    )
    for finding, rows in rows_by_finding.items():
        first = min(rows, key=arrival)
        last = max(rows, key=arrival)
        yield *finding, first["message_id"], first["sender_id"], first[
            "received_at"
        ], last["received_at"]


def stream_dedup_requests(data_dir):
    for key, deliveries in group_by_key(
        (request_key(root), arrival(row))
        for row, root in read_valid_deliveries(data_dir)
    ).items():
        sessions = []
        for delivery in sorted(deliveries):
            if not sessions or delivery[0] - sessions[-1][-1][0] > timedelta(hours=24):
                sessions.append([])
            sessions[-1].append(delivery)
        yield from (
            (key, session[0][0], session[-1][0], session[0][1], len(session))
            for session in sessions
        )


def stream_match_feeds(data_dir):
    uploads_by_key = group_by_key(
        (request_key(root), (upload, pos))
        for upload, pos, root in read_uploaded_documents(data_dir)
    )
    for row, root in read_valid_messages(data_dir):
        key = request_key(root)
        by_file = group_by_key(
            ((upload["file_id"], upload["landed_at"]), pos)
            for upload, pos in uploads_by_key[key]
        )
        for (file_id, landed_at), positions in by_file.items():
            if abs(landed_at - row["received_at"]) <= timedelta(hours=48):
                yield row["message_id"], file_id, key, row[
                    "received_at"
                ], landed_at, min(positions)
