"""Pieces of DuckDB SQL shared by the ``*_sql`` modules.

Those modules state what a query returns a second time, in another engine and with no thought for scale.
The tests compare the two. Nothing in them runs in a job.
"""


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(13) || chr(10))"


def trim_to_null_sql(text: str) -> str:
    return f"nullif({trim_sql(text)}, '')"


def leaf_columns(path: str) -> str:
    tag = path.rpartition(".")[2]
    return f"{trim_to_null_sql(path + '._VALUE')} AS {tag}, {path}._id AS {tag}_id"


def compact_json(value: str) -> str:
    """JSON without null members. A quote inside a string is escaped, so the patterns match only members."""
    later_nulls_gone = (
        rf"""regexp_replace(to_json({value})::VARCHAR, ',"\w+":null', '', 'g')"""
    )
    return rf"""regexp_replace({later_nulls_gone}, '"\w+":null,?', '', 'g')"""


def document_json(doc: str) -> str:
    members = ("TransactionEffectiveDt", "TransactionRequestDt", "RequId", "Producer")
    return compact_json(
        "{" + ", ".join(f"'{name}': {doc}.{name}" for name in members) + "}"
    )


def unnest_sql(source: str, items: str, name: str) -> str:
    """The rows of ``source`` once per non-null entry of a list, with ``<name>`` and ``<name>_pos``."""
    return f"""(
    SELECT * FROM (
        SELECT *, unnest({items}) AS {name}, (generate_subscripts({items}, 1) - 1)::INTEGER AS {name}_pos FROM {source}
    ) WHERE {name} IS NOT NULL
)"""


UNNESTED_REQUESTS = f"""
producers AS {unnest_sql("parsed_requests", "doc.Producer", "producer")},
names AS {unnest_sql("producers", "producer.GeneralPartyInfo.NameInfo", "name")},
infos AS {unnest_sql("producers", "producer.ProducerInfo", "info")}
"""
