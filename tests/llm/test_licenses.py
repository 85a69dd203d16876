"""Tests for license detection. The surrounding documents and all edits to the license texts are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import col

from docshred.llm import queries
from docshred.llm.license_templates import TEMPLATES, Template
from docshred.llm.licenses import LicenseScanner, find_licenses, strictest_family
from tests.compare import table
from tests.llm.corpus import make_documents, collect_by_doc_id, generate_text

SCANNER = LicenseScanner()
FULL_TEXTS = {template.license: template.text for template in reversed(TEMPLATES)}


def detect_licenses(text: str) -> list[tuple[str, str]]:
    return [(license_id, wording) for _, _, license_id, _, wording, *_ in SCANNER(text)]


def test_identifies_each_template_embedded_in_prose():
    for template in TEMPLATES:
        prefix = generate_text(template.text, 300) + " "
        ((start, end, license_id, family, wording, reduction, _, differences),) = (
            SCANNER(f"{prefix}{template.text} {generate_text(2, 300)}")
        )
        assert (license_id, family, wording, differences) == (
            template.license,
            template.family,
            "exact",
            [],
        )
        assert (start, end) == (
            len(prefix),
            len(prefix) + len(template.text.rstrip("./")),
        )
        assert reduction > 0.5


def test_ignores_case_line_wrapping_and_comment_markers():
    commented = textwrap.indent(
        textwrap.fill(FULL_TEXTS["BSD-3-Clause"].upper(), 40), " * "
    )
    assert detect_licenses(f"/*\n{commented}\n */\nint main() {{}}") == [
        ("BSD-3-Clause", "exact")
    ]


def test_reports_differences_and_flags_substantive_changes_as_altered():
    reworded = FULL_TEXTS["MIT"].replace("THE AUTHORS", "FEN AND MOOR")
    assert detect_licenses(reworded) == [("MIT", "reworded")]
    assert SCANNER(reworded)[0][-1] == [("the authors", "fen and moor")]
    assert detect_licenses(
        FULL_TEXTS["MIT"].replace("rights to use,", "rights to use, but not to")
    ) == [("MIT", "altered")]
    assert detect_licenses("This is not released under the MIT License.") == [
        ("MIT", "altered")
    ]


@pytest.mark.parametrize(
    "text",
    [
        "She lost her driving license under the bridge, and with it all rights to the reserved parking.",
        "Released under the Moor License.",
        "Licensed under the GNU General Public License, version 7.",
        "The warranty covers damages, provided that permission is granted.",
    ],
)
def test_license_keywords_do_not_cause_false_positives(text):
    assert detect_licenses(text) == []


def test_finds_all_licenses_of_long_list_in_order():
    license_ids = [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "Apache-2.0",
        "BSD-3-Clause",
        "GPL-2.0",
        "LGPL-3.0",
        "CC-BY-NC-4.0",
    ] * 4
    text = "license " * 3000 + "\n\n".join(
        FULL_TEXTS[license_id] for license_id in license_ids
    )
    assert detect_licenses(text) == [
        (license_id, "exact") for license_id in license_ids
    ]


def test_detects_adjacent_licenses():
    rng = random.Random(1)
    for _ in range(150):
        templates = rng.choices(TEMPLATES, k=rng.randint(2, 6))
        text = "".join(
            f"{generate_text(rng.random(), rng.choice([0, 3, 40]))} {template.text}\n"
            for template in templates
        )
        assert detect_licenses(text) == [
            (template.license, "exact") for template in templates
        ]


def test_custom_templates_require_a_cue(spark):
    custom_templates = [
        Template("LicenseRef-Moor", "restricted", "Nur für den Gebrauch im Moor")
    ]
    with pytest.raises(ValueError, match="no cue"):
        LicenseScanner(custom_templates)
    scanned_df = find_licenses(
        make_documents(spark, ["NUR FÜR DEN GEBRAUCH IM MOOR"]),
        custom_templates,
        cues=["für den"],
    )
    assert scanned_df.first().licenses[0].license == "LicenseRef-Moor"


def test_selects_strictest_license_family(spark):
    texts = [
        "under the MIT License",
        "under the MIT License, parts under CC BY-SA 4.0",
        "not under CC0 1.0",
        "none",
    ]
    texts += [
        "All rights reserved.",
        "All rights reserved. Licensed under the ISC License.",
    ]
    families_df = find_licenses(make_documents(spark, texts)).withColumn(
        "family", strictest_family(col("licenses"))
    )
    assert collect_by_doc_id(families_df, "family") == [
        "permissive",
        "copyleft",
        "restricted",
        None,
        "proprietary",
        "permissive",
    ]


def test_sample_license_report_matches_notices_in_text(spark, sample_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = [
        row["text"]
        for row in sorted(table(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ]
    expected = [
        ",".join(license_id for license_id, notice in notices.items() if notice in text)
        for text in texts
    ]
    assert any(expected)
    assert (
        collect_by_doc_id(queries.license_report(spark, sample_dir), "licenses")
        == expected
    )
