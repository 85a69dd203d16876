"""Small edge-case test tables. All names, tax numbers and malformed payloads are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from docshred.plans.stored import STORED_TABLES
from docshred.sources.tables import REQUEST_SCHEMA

TAG = "PersAutoPolicyModRq"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCHEMAS = {
    "policy_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "sender_id": pa.int64(),
            "sent_at": _UTC_TIMESTAMP,
            "received_at": _UTC_TIMESTAMP,
            "payload": pa.string(),
        }
    ),
    "message_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "landed_at": _UTC_TIMESTAMP,
            "content": pa.string(),
        }
    ),
    "parsed_requests": to_arrow_schema(REQUEST_SCHEMA),
    **{table.name: to_arrow_schema(table.schema) for table in STORED_TABLES},
}


def request(body: str, attributes: str = "") -> str:
    return f"<{TAG}{attributes}>{body}</{TAG}>"


def request_date_xml(day: str) -> str:
    return f"<TransactionRequestDt>{day}</TransactionRequestDt>"


def effective_date_xml(day: str) -> str:
    return f"<TransactionEffectiveDt>{day}</TransactionEffectiveDt>"


def names(*entries: str) -> str:
    return request(
        f"<Producer><GeneralPartyInfo>{''.join(entries)}</GeneralPartyInfo></Producer>"
    )


FULL_REQUEST = request("""
  <RequId>Q-1</RequId>
  <TransactionRequestDt id="d1">2025-03-02</TransactionRequestDt>
  <TransactionEffectiveDt id="d2">2025-03-09</TransactionEffectiveDt>
  <Producer id="p">
    <ItemIdInfo id="i"><AgencyId id="i1">0042</AgencyId><InsurerId id="i2">09</InsurerId></ItemIdInfo>
    <GeneralPartyInfo id="g">
      <NameInfo id="n1">
        <CommlName id="c1"><CommercialName id="m1">Postal: Fen &amp; Moor</CommercialName></CommlName>
        <TaxIdentity id="t"><TaxIdTypeCd id="t1">CORP</TaxIdTypeCd><TaxId id="">00-0000001</TaxId></TaxIdentity>
      </NameInfo>
      <NameInfo id="n2"><CommlName id="c2"><CommercialName id="m2">Invoice: Fen</CommercialName></CommlName></NameInfo>
    </GeneralPartyInfo>
    <ProducerInfo id="k1">
      <ContractNumber id="k2">A01</ContractNumber><ProducerSubCode>007</ProducerSubCode>
    </ProducerInfo>
    <ProducerInfo id="k2"><ContractNumber id="k3">b02</ContractNumber></ProducerInfo>
  </Producer>
""")
REFORMATTED_REQUEST = (
    "".join(line.strip() for line in FULL_REQUEST.splitlines())
    .replace('"', "'")
    .replace("&amp;", "<![CDATA[&]]>")
)

WELL_FORMED_PAYLOADS = [
    FULL_REQUEST,
    REFORMATTED_REQUEST,
    FULL_REQUEST.replace(
        "</Producer>", "</Producer><Remark> call back </Remark><Remark>second</Remark>"
    ),
    FULL_REQUEST.replace("</Producer>", "</Producer><Remark>other</Remark>"),
    FULL_REQUEST.replace(
        "</Producer>", "</Producer><Remark> </Remark><Remark>too late</Remark>"
    ),
    FULL_REQUEST.replace("A01", "A02"),
    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\r\n<!-- <{TAG}> -->{FULL_REQUEST}\r\n',
    f"{BYTE_ORDER_MARK}<?xml version='1.0' encoding='ISO-8859-1'?><?note x?>"
    + request("<RequId>é</RequId>")
    + "<!-- end -->",
    f'<!DOCTYPE {TAG} [<!ENTITY who "Fen">]>' + request("<RequId>&who;</RequId>"),
    f"<{TAG}/>",
    f"<{TAG} rev='2' ></{TAG} >",
    request(""),
    request("<RequId/><TransactionRequestDt/><Producer/><Producer id=''> </Producer>"),
    request("<RequId> a<!-- x --> <!-- y -->b<Inner>no</Inner> <?pi?>c </RequId>"),
    request(
        "<RequId kind='x' VALUE='y'><![CDATA[ <a> ]]> <![CDATA[]]]]><![CDATA[>]]>&#13;&#x20BB7;</RequId>"
    ),
    request(f"<RequId>{NO_BREAK_SPACE}</RequId><RequId>second</RequId>"),
    request(
        "<requid>lower</requid><PRODUCER id='1'/><Producer ID='2' Id = '3'/><Producer id\n=\n'4'>"
        "<_id>5</_id></Producer>"
    ),
    request(
        "<Producer id=' a\tb&#9;&#10;&quot;>'>stray<ItemIdInfo/>text</Producer>",
        " b='2' a='1&lt;'",
    ),
    request(request_date_xml("2025-02-30") + request_date_xml("2025-02-01")),
    request(request_date_xml(" 2024-02-29\n") + effective_date_xml(" ")),
    request(request_date_xml("2025-1-5") + effective_date_xml("0000-01-01")),
    request(request_date_xml("0001-01-01") + effective_date_xml("1582-10-10")),
    request(effective_date_xml("2025-01-05T10:00")),
    request(
        f"<Ext><{TAG}><RequId>inner</RequId></{TAG}></Ext><RequId>outer</RequId><{TAG}Ack/>"
    ),
    request(
        "<Ext id='1'>" * 15 + "<Item>1</Item><Item name='n'>1.50</Item>" + "</Ext>" * 15
    ),
    request(
        "<x:RequId>prefixed</x:RequId><a.b c-d='1'>true</a.b><Count>-12</Count>",
        " xmlns='urn:a'",
    ),
    names(
        "<NameInfo id='n'/>",
        "<NameInfo id='n'/>",
        "<NameInfo><TaxIdentity/></NameInfo>",
    ),
    names(
        "<NameInfo><CommlName><CommercialName lang='es'> padded </CommercialName><Alias>a</Alias><Alias>b</Alias>"
        "<Alias/><alias>c</alias><ordinal>7</ordinal></CommlName><CommlName id='second' x='1'><Odd/></CommlName>"
        "<TaxIdentity><IssuedDt>2020-01-01</IssuedDt><TaxId>1</TaxId><TaxId>1</TaxId></TaxIdentity></NameInfo>"
    ),
    request(
        "<Producer><GeneralPartyInfo id='a'><Site use=''><Line> 1 Fen Row </Line><Line/>"
        "<Wrap><ZoneCd>no</ZoneCd></Wrap><ZoneCd>01</ZoneCd><ZoneCd>02</ZoneCd></Site></GeneralPartyInfo>"
        "<GeneralPartyInfo id='b' x='1'><NameInfo id='z'/><Site><Line>2 Moor Row</Line></Site></GeneralPartyInfo>"
        "</Producer><Producer><GeneralPartyInfo><Site/></GeneralPartyInfo>"
        "<ItemIdInfo><AgencyId id='1'>7</AgencyId><AgencyId_id>2</AgencyId_id></ItemIdInfo></Producer>"
    ),
]
WRONG_ROOT_PAYLOADS = [
    "<Boat id='1'><Hull>3</Hull><Hull>4</Hull></Boat>",
    FULL_REQUEST.replace(TAG, TAG.lower()),
    f"<{TAG}Ack/>",
]
MALFORMED_PAYLOADS = [
    "no markup at all",
    FULL_REQUEST[:200],
    FULL_REQUEST.removesuffix(f"</{TAG}>"),
    FULL_REQUEST + "trailing",
    FULL_REQUEST + FULL_REQUEST,
    FULL_REQUEST + "<!-- a -- b -->",
    f"<{TAG}/></{TAG}>",
    " <?xml version='1.0'?>" + FULL_REQUEST,
    request("<Remark>this & that</Remark>"),
    request("<Remark>x</remark>"),
    request("<Remark kind=late/>"),
    request("<RequId>&unknown;</RequId>"),
    request("<RequId>\x01</RequId>"),
    request("<Producer id='1' id='2'/>"),
    "<?xml version='1.0'\x0b?>" + FULL_REQUEST,
]
BLANK_PAYLOADS = [None, "", " \t\r\n"]

FILE_CONTENTS = [
    FULL_REQUEST,
    FULL_REQUEST,
    "",
    "<Batch></Batch>",
    f"\n{FULL_REQUEST}\n{REFORMATTED_REQUEST}",
    f"<?xml version='1.0'?><Batch>{FULL_REQUEST[:300]}{WELL_FORMED_PAYLOADS[5]}<{TAG}Ack>x</{TAG}Ack>{MALFORMED_PAYLOADS[8]}{WELL_FORMED_PAYLOADS[12]}",
    f"{WELL_FORMED_PAYLOADS[5]}</{TAG}> & {FULL_REQUEST[:120]}<{TAG}Ack/>",
    request("<RequId>cut-1</RequId>")
    + request("<RequId>cut-2</RequId>").removesuffix(f"</{TAG}>"),
    f"<{TAG} /> <{TAG}/>{request('<RequId>Q-1</RequId>')}<{TAG}\n></{TAG} >",
    "".join(WELL_FORMED_PAYLOADS[11:24]),
    "".join(WELL_FORMED_PAYLOADS[24:]),
    "".join(request(f"<RequId>ü-{i}</RequId>") for i in range(60)),
]

_START_TIME = datetime(2025, 6, 30, 23, 30, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def generate_messages() -> list[dict]:
    """Generate a message per payload near month ends, plus duplicates of one request at and just past the time limits."""
    rng, day = random.Random(1), timedelta(days=1)
    arrivals = [
        (payload, _START_TIME + rng.choice([-150, -30, 0, 0, 1, 92]) * day)
        for payload in WELL_FORMED_PAYLOADS
        + WRONG_ROOT_PAYLOADS
        + MALFORMED_PAYLOADS
        + BLANK_PAYLOADS
    ]
    delays = [
        -2 * day - _MICROSECOND,
        -2 * day,
        0 * day,
        day,
        2 * day,
        3 * day + _MICROSECOND,
        3 * day + _MICROSECOND,
    ]
    arrivals += [
        (rng.choice([FULL_REQUEST, REFORMATTED_REQUEST]), _START_TIME + delay)
        for delay in delays
    ]
    messages = []
    for i, (payload, received_at) in enumerate(arrivals):
        latency = rng.choice(
            [
                None,
                timedelta(hours=1),
                timedelta(hours=1) + _MICROSECOND,
                -day,
                20 * day,
            ]
        )
        messages.append(
            {
                "message_id": 500 - 11 * i,
                "sender_id": rng.choice([None, 1, 1, 2]),
                "sent_at": latency and received_at - latency,
                "received_at": received_at,
                "payload": payload,
            }
        )
    return messages + messages[::3] + messages[:1] * 5


def uploads() -> list[dict]:
    return [
        {
            "file_id": 90 - i,
            "file_name": f"f{i % 5}.xml",
            "landed_at": _START_TIME + i // 5 * _MICROSECOND,
            "content": text,
        }
        for i, text in enumerate(FILE_CONTENTS)
    ]


_IDS = [None, "", " ", "a", "A", "b", "c", "d,e"]
_CODES = [
    *(None, "", " \t", "7", "07", " 007\n", "000", "0", "a1", "A1", "00" + "9" * 25),
    *("unknown", "all", "\N{ARABIC-INDIC DIGIT ONE}"),
]
_TAX_NUMBERS = [
    None,
    " ",
    "00-000",
    "n/a",
    "00-17",
    "0017",
    "17",
    "00-23",
    "00-31",
    "00-47",
]
_NAMES = [
    *(
        None,
        "",
        " ",
        ":",
        "Postal:",
        " : Fen",
        "Fen",
        "Postal: Fen",
        " Postal :FEN ",
        "Postal: Fenn",
    ),
    *(
        "Legal: Fen:\t Moor",
        "Legal: fen: moor",
        "Legal: Fén",
        "Legal: FÉN",
        "Legal: F\U00020bb7n",
    ),
    *(
        f"Legal: Fen{NO_BREAK_SPACE}",
        'Legal: "F" \\ <&> ]]>',
        "Legal: a\r\nb",
        "Legal: \x01bell\x1f",
        "x",
        "xy",
    ),
]
_DATES = [
    None,
    date(2023, 12, 31),
    date(2024, 1, 1),
    *(date(2025, 3, day) for day in (1, 2, 9)),
    date(2025, 11, 5),
]


def generate_requests() -> list[dict]:
    """Generate random requests with duplicates, revisions and tied arrival times. Any field may be null or empty."""
    rng = random.Random(2)
    choice = rng.choice

    def make_section(**children):
        return None if rng.random() < 0.15 else {"_id": choice(_IDS), **children}

    def make_leaf(values):
        return (
            None
            if rng.random() < 0.15
            else {"_VALUE": choice(values), "_id": choice(_IDS)}
        )

    def make_array(factory):
        return (
            None
            if rng.random() < 0.1
            else [factory() for _ in range(rng.randrange(3))] * choice([1, 1, 2])
        )

    def make_name():
        tax = make_section(TaxIdTypeCd=make_leaf(_CODES), TaxId=make_leaf(_TAX_NUMBERS))
        return make_section(
            CommlName=make_section(CommercialName=make_leaf(_NAMES)),
            TaxIdentity=choice([tax, None]),
        )

    def make_producer():
        return make_section(
            ItemIdInfo=make_section(
                AgencyId=make_leaf(_CODES), InsurerId=make_leaf(_CODES)
            ),
            GeneralPartyInfo=make_section(NameInfo=make_array(make_name)),
            ProducerInfo=make_array(
                lambda: make_section(
                    ContractNumber=make_leaf(_CODES), ProducerSubCode=make_leaf(_CODES)
                )
            ),
        )

    docs = [
        {
            "RequId": choice(
                [None, " ", "R", " R\n", "r", "TEST", "TEST", "TEST", f"R{i}"]
            ),
            "TransactionRequestDt": make_leaf(_DATES),
            "TransactionEffectiveDt": make_leaf(_DATES),
            "Producer": make_array(make_producer),
        }
        for i in range(200)
    ]
    docs += [
        *docs[:20],
        None,
        None,
        dict.fromkeys(docs[0]),
        {**docs[0], "Producer": [{"_id": 'a\t"b"\r\n'}]},
    ]
    boundary = datetime(2025, 10, 1, tzinfo=UTC)
    times = [
        boundary,
        boundary - _MICROSECOND,
        boundary - timedelta(days=200),
        boundary + timedelta(days=9),
    ]
    return [
        {"request_no": 7 * i - 50, "received_at": choice(times), "doc": doc}
        for i, doc in enumerate(docs)
    ]


def stored() -> dict[str, list[dict]]:
    """Generate parent-child tables with duplicates, orphans, wrong ancestor keys, key skew and conflicting names."""
    rng = random.Random(3)
    all_rows = {}
    stored_rows = {}
    choice = rng.choice
    value_pools = {
        "requ_id": [None, "R ", "TEST", "old", "older"],
        "commercial_name": _NAMES,
    }
    for table in STORED_TABLES:
        all_rows[table] = []
        for i in range(60 if table.parent else 20):
            row = {table.key: f"{table.key[:4]}{i:02}"}
            if table.parent:
                parent = choice(
                    [
                        all_rows[table.parent][0],
                        choice(all_rows[table.parent]),
                        choice(all_rows[table.parent]),
                    ]
                )
                row |= {key: parent[key] for key in table.ancestor_keys}
                for ancestor in table.ancestors[:-1]:
                    if rng.random() < 0.08:
                        row[ancestor.key] = choice(
                            [choice(all_rows[ancestor])[ancestor.key], "nowhere"]
                        )
            for column in table.values:
                row[column] = choice(
                    _DATES
                    if column.endswith("_dt")
                    else value_pools.get(column, [None, None, *_CODES])
                )
            all_rows[table].append(row)
        sampled_rows = all_rows[table][:1] + [
            row for row in all_rows[table] if rng.random() > 0.1
        ]
        stored_rows[table.name] = sampled_rows + rng.choices(sampled_rows, k=15)
    stored_rows["stored_comml_names"] += [
        {
            **row,
            "comml_id": choice(_IDS),
            "name_key": choice([row["name_key"], "name01"]),
        }
        for row in stored_rows["stored_comml_names"][:20]
    ]
    return stored_rows


def tables() -> dict[str, list[dict]]:
    return {
        "policy_messages": generate_messages(),
        "message_files": uploads(),
        "parsed_requests": generate_requests(),
        **stored(),
    }


def write_data_folder(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_xml_files(folder: Path, files: list[dict]) -> str:
    """Write each upload as ``<file_id>.xml``."""
    folder.mkdir(exist_ok=True)
    for upload in files:
        (folder / f"{upload['file_id']}.xml").write_bytes(upload["content"].encode())
    return str(folder)


def write_xml_folder(folder: Path, *contents: str) -> str:
    return write_xml_files(
        folder, [{"file_id": i, "content": text} for i, text in enumerate(contents)]
    )
