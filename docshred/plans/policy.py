"""XML layout and the eight table definitions for policy change requests."""

from __future__ import annotations

from docshred.plans.layout import Attribute, Element
from docshred.plans.tables import ShredPlan, Table

ROW_TAG = "PersAutoPolicyModRq"

_ID = (Attribute("id"),)


def _leaf(tag: str, text_type: str = "string") -> Element:
    return Element(tag, attributes=_ID, text=text_type)


def _section(tag: str, *children: Element) -> Element:
    return Element(tag, children, _ID)


def _list(tag: str, *children: Element) -> Element:
    return Element(tag, children, _ID, repeated=True)


LAYOUT = Element(
    ROW_TAG,
    (
        Element("RequId", text="string"),
        _leaf("TransactionRequestDt", "date"),
        _leaf("TransactionEffectiveDt", "date"),
        _list(
            "Producer",
            _section("ItemIdInfo", _leaf("AgencyId"), _leaf("InsurerId")),
            _section(
                "GeneralPartyInfo",
                _list(
                    "NameInfo",
                    _section("CommlName", _leaf("CommercialName")),
                    _section("TaxIdentity", _leaf("TaxIdTypeCd"), _leaf("TaxId")),
                ),
            ),
            _list("ProducerInfo", _leaf("ContractNumber"), _leaf("ProducerSubCode")),
        ),
    ),
)

# Downstream consumers depend on these output table names and key column stems.
REQUESTS = Table(
    name="TABLE_PersAutoPolicyModRq",
    tag=ROW_TAG,
    stem="PersAutoPolicyModRq",
)
PRODUCERS = Table(
    name="TABLE_PersAutoPolicyModRq_Producer",
    tag="Producer",
    stem="PersAutoPolicyModRq_Producer",
    parent=REQUESTS,
)
ITEM_IDS = Table(
    name="TABLE_PersAutoPolicyModRq_Producer_ItemIdInfo",
    tag="ItemIdInfo",
    stem="PersAutoPolicyModRq_Producer_ItemIdInfo",
    parent=PRODUCERS,
)
PARTIES = Table(
    name="TABLE_PersAutoPolicyModRq_Producer_GeneralPartyInfo",
    tag="GeneralPartyInfo",
    stem="Producer_GeneralPartyInfo",
    parent=PRODUCERS,
)
NAMES = Table(
    name="TABLE_PersAutoPolicyModRq_Producer_GeneralPartyInfo_NameInfo",
    tag="NameInfo",
    stem="GeneralPartyInfo_NameInfo",
    parent=PARTIES,
    key_last=True,
)
COMMERCIAL_NAMES = Table(
    name="TABLE_PersAutoPolicyModRq_Producer_GeneralPartyInfo_NameInfo_CommlName",
    tag="CommlName",
    stem="NameInfo_CommlName",
    parent=NAMES,
    even_if_missing=True,
)
TAX_IDENTITIES = Table(
    name="TABLE_PersAutoPolicyModRq_Producer_GeneralPartyInfo_NameInfo_CommlName_TaxIdentity",
    tag="TaxIdentity",
    stem="NameInfo_TaxIdentity",
    parent=NAMES,
)
PRODUCER_INFOS = Table(
    name="TABLE_PersAutoPolicyModRq_Producer_ProducerInfo",
    tag="ProducerInfo",
    stem="Producer_ProducerInfo",
    parent=PRODUCERS,
)

# Short names that identify the tables in a full row dump.
SHORT_NAMES = {
    "request_table": REQUESTS,
    "producer_table": PRODUCERS,
    "item_id_table": ITEM_IDS,
    "party_table": PARTIES,
    "name_table": NAMES,
    "commercial_name_table": COMMERCIAL_NAMES,
    "tax_identity_table": TAX_IDENTITIES,
    "producer_info_table": PRODUCER_INFOS,
}

POLICY = ShredPlan(
    LAYOUT,
    (
        REQUESTS,
        PRODUCERS,
        ITEM_IDS,
        PARTIES,
        COMMERCIAL_NAMES,
        NAMES,
        TAX_IDENTITIES,
        PRODUCER_INFOS,
    ),
    leading_members=(
        "TransactionEffectiveDt",
        "TransactionRequestDt",
        "RequId",
        "Producer",
    ),
)
