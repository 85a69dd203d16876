"""The eight stored tables, which mirror the policy table hierarchy under a legacy loader's names.

That loader duplicated rows, dropped others and wrote incorrect ancestor keys above the direct parent,
so consumers must not assume key uniqueness or referential integrity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DateType, StringType, StructField, StructType

from docshred.plans import policy
from docshred.plans.tables import Table

_DATE_COLUMNS = ("request_dt", "effective_dt")


@dataclass(frozen=True)
class StoredTable:
    """Definition of a stored table. ``values`` maps by position to the value columns of ``source``."""

    name: str
    key: str
    parent: StoredTable | None
    values: tuple[str, ...]
    source: Table

    @property
    def path(self) -> str:
        """The table's path relative to the data directory."""
        return f"{self.name}.parquet"

    @property
    def ancestors(self) -> tuple[StoredTable, ...]:
        """The ancestor tables, root first."""
        return (*self.parent.ancestors, self.parent) if self.parent else ()

    @property
    def children(self) -> list[StoredTable]:
        return [table for table in STORED_TABLES if table.parent is self]

    @property
    def ancestor_keys(self) -> list[str]:
        return [ancestor.key for ancestor in self.ancestors]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.ancestor_keys, *self.values]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, DateType() if name in _DATE_COLUMNS else StringType())
                for name in self.columns
            ]
        )


REQUESTS = StoredTable(
    "stored_requests",
    "request_key",
    None,
    ("requ_id", "request_dt", "request_dt_id", "effective_dt", "effective_dt_id"),
    policy.REQUESTS,
)
PRODUCERS = StoredTable(
    "stored_producers", "producer_key", REQUESTS, ("producer_id",), policy.PRODUCERS
)
ITEM_IDS = StoredTable(
    "stored_item_ids",
    "item_key",
    PRODUCERS,
    ("item_id", "agency_code", "agency_code_id", "insurer_code", "insurer_code_id"),
    policy.ITEM_IDS,
)
PARTIES = StoredTable(
    "stored_parties", "party_key", PRODUCERS, ("party_id",), policy.PARTIES
)
NAMES = StoredTable("stored_names", "name_key", PARTIES, ("name_id",), policy.NAMES)
COMMERCIAL_NAMES = StoredTable(
    "stored_comml_names",
    "comml_key",
    NAMES,
    ("comml_id", "commercial_name", "commercial_name_id"),
    policy.COMMERCIAL_NAMES,
)
TAX_IDS = StoredTable(
    "stored_tax_ids",
    "tax_key",
    NAMES,
    ("identity_id", "tax_type", "tax_type_id", "tax_number", "tax_number_id"),
    policy.TAX_IDENTITIES,
)
CONTRACTS = StoredTable(
    "stored_contracts",
    "contract_key",
    PRODUCERS,
    ("info_id", "contract_number", "contract_number_id", "sub_code", "sub_code_id"),
    policy.PRODUCER_INFOS,
)

# Parents come before their children.
STORED_TABLES = (
    REQUESTS,
    PRODUCERS,
    ITEM_IDS,
    PARTIES,
    NAMES,
    COMMERCIAL_NAMES,
    TAX_IDS,
    CONTRACTS,
)
