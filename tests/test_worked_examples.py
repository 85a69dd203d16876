"""Check reports against hand-computed results on small synthetic datasets."""

from datetime import UTC, date, datetime

from docshred import queries
from tests import brute_force, odd_data
from tests.compare import assert_same_rows
from tests.odd_data import request_date_xml, request


def write_requests(folder, *requests: tuple[int, str]) -> str:
    """Write a data folder of requests, numbered from 1, given as (day received in May, XML content) pairs."""
    timestamps = [datetime(2025, 5, day, tzinfo=UTC) for day, _ in requests]
    docs = [
        brute_force.to_typed_value(brute_force.parse(request(content)))
        for _, content in requests
    ]
    rows = [
        {"request_no": i + 1, "received_at": timestamps[i], "doc": doc}
        for i, doc in enumerate(docs)
    ]
    return odd_data.write_data_folder(folder, {"parsed_requests": rows})


def producer_xml(agency_id: str, *names: str) -> str:
    names_xml = "".join(
        f"<NameInfo><CommlName><CommercialName>{n}</CommercialName></CommlName></NameInfo>"
        for n in names
    )
    item_id_xml = f"<ItemIdInfo><AgencyId>{agency_id}</AgencyId></ItemIdInfo>"
    return f"<Producer>{item_id_xml}<GeneralPartyInfo>{names_xml}</GeneralPartyInfo></Producer>"


def test_name_history_tracks_changes_and_orders_late_arrivals_by_request_date(
    spark, tmp_path
):
    folder = write_requests(
        tmp_path,
        (
            1,
            request_date_xml("2025-01-01")
            + producer_xml("07", "Legal: Fen", "no role"),
        ),
        (
            2,
            request_date_xml("2025-01-09")
            + producer_xml(" 07 ", "Legal: overruled", "Legal:Fen"),
        ),
        (3, request_date_xml("2025-03-01") + producer_xml("07", "Legal: Fen")),
        (9, request_date_xml("2025-02-01") + producer_xml("07", "Legal: Moor")),
        (
            8,
            request_date_xml("2025-02-01")
            + producer_xml("07", "Legal: earlier arrival"),
        ),
        (4, producer_xml("07", "Legal: undated")),
    )
    expected = [
        ("07", "Legal", date(2025, 1, 1), date(2025, 2, 1), "Fen", 2),
        ("07", "Legal", date(2025, 2, 1), date(2025, 3, 1), "Moor", 1),
        ("07", "Legal", date(2025, 3, 1), None, "Fen", 1),
    ]
    assert_same_rows(queries.agency_name_history(spark, folder), expected)


def test_revision_diff_compares_consecutive_versions_in_arrival_order(spark, tmp_path):
    folder = write_requests(
        tmp_path,
        (5, "<RequId>R</RequId>" + producer_xml("08", "Fen")),
        (
            1,
            "<RequId> R </RequId>"
            + request_date_xml("2025-01-01")
            + producer_xml("07"),
        ),
        (6, "<RequId>R</RequId>" + producer_xml("08", " Fen ")),
        (2, "<RequId>r</RequId>" + producer_xml("09")),
    )
    name_path = "Producer[0]/GeneralPartyInfo/NameInfo[0]/CommlName/CommercialName"
    expected = [
        (1, "TransactionRequestDt", "R", 2, "removed", "2025-01-01", None),
        (1, "Producer[0]/ItemIdInfo/AgencyId", "R", 2, "changed", "07", "08"),
        (1, name_path, "R", 2, "added", None, "Fen"),
    ]
    assert_same_rows(queries.revision_diff(spark, folder), expected)


def test_roster_joins_siblings_and_tolerates_mixed_case_duplicates_and_missing_requests(
    spark, tmp_path
):
    def make_row(producer_key: str, **values) -> dict:
        return {
            "producer_key": producer_key,
            "request_key": f"of {producer_key}",
            **values,
        }

    items = [
        make_row("p", agency_code="07"),
        make_row("q", agency_code=" 07", insurer_code=" "),
        make_row("r", agency_code=""),
    ]
    contracts = [
        make_row("p", contract_number="a1", sub_code="1"),
        make_row("q", contract_number="A1 ", sub_code="2"),
        make_row("q", contract_number="A1"),
        make_row("r", contract_number="B2"),
    ]
    tables = {
        "stored_requests": [{"request_key": "of p", "effective_dt": date(2024, 2, 1)}],
        "stored_item_ids": [
            {"item_key": str(i), **item} for i, item in enumerate(items)
        ]
        * 2,
        "stored_contracts": [
            {"contract_key": str(i), **contract} for i, contract in enumerate(contracts)
        ]
        * 3,
    }
    expected = [("07", "unknown", "A1", 2, 2, date(2024, 2, 1), date(2024, 2, 1))]
    assert_same_rows(
        queries.contract_roster(spark, odd_data.write_data_folder(tmp_path, tables)),
        expected,
    )
