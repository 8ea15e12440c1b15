"""Test licence family classification on synthetic notices that the model was not trained on."""

import re
import textwrap
from collections import Counter

import pytest

from marketloom.llm.licence_notices import NOTICES
from marketloom.llm.licences import fit_licence_model, scan_licences
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

NOTICE_CASES = {
    "This code is RELEASED UNDER THE MIT LICENSE; see the file for details.": ["MIT"],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    "This work is licensed under the GNU General Public License, version 2.": ["GPL"],
    "It is licensed under the GNU Lesser General Public License.": ["LGPL"],
    "Photo licensed under CC BY-NC 3.0": ["CC-BY-NC"],
    "Map licensed under CC BY-SA 4.0\n(c) 2020 Example Ltd. All rights reserved": [
        "CC-BY-SA",
        "proprietary",
    ],
    f"{generate_text(1, 300)} Released under the MIT License. {generate_text(2, 300)}": [
        "MIT"
    ],
    "Licensed under the Imaginary Widget License.": [],
    "The general public may apply for a fishing license under the new rules.": [],
    "Apache helicopters were seen near MIT.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 150) + "\nAll rights reserved." * (n % 3 == 0))
        for n in range(200)
    ]
    return fit_licence_model(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    )


def test_detects_licence_families_without_false_positives(spark, model):
    expected = NOTICE_CASES | {
        text: [family] for family in NOTICES for text in NOTICES[family]
    }
    actual = sorted(
        scan_licences(documents(spark, list(enumerate(expected))), model).collect()
    )
    assert dict(zip(expected, [row.licences for row in actual])) == expected
    assert [finding.paragraph for finding in actual[5].findings] == [0, 1]


def test_detects_line_wrapped_notices(spark, model):
    expected = {
        textwrap.fill(text, width, subsequent_indent=indent, break_long_words=False): [
            family
        ]
        for family in NOTICES
        for text in NOTICES[family]
        for width, indent in ((72, ""), (40, "# "), (15, ""))
    }
    prefix, suffix = NOTICES["BSD"][-1].split(" modification, ")
    expected |= {
        f"{prefix}\nchanges, {suffix}": ["BSD"],
        f"{prefix}\n\nmodification, {suffix}": [],
    }
    actual = sorted(
        scan_licences(documents(spark, list(enumerate(expected))), model).collect()
    )
    assert dict(zip(expected, [row.licences for row in actual])) == expected


def test_notice_is_not_merged_with_preceding_complete_sentence(spark, model):
    docs_df = documents(
        spark, [(1, "So it is.\nLicensed under the Apache License, Version 2.0")]
    )
    [row] = scan_licences(docs_df, model).collect()
    assert [(finding.paragraph, finding.family) for finding in row.findings] == [
        (1, "Apache")
    ]


def test_finding_without_template_match_is_unconfirmed(spark, model):
    docs_df = documents(spark, [(1, "gnu affero agpl, affero general")])
    [row] = scan_licences(docs_df, model).collect()
    assert row.licences == []
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]


def test_scans_edge_case_rows_without_python_udfs(spark, model, capsys):
    rows = (
        make_edge_case_rows()
        + [(1, generate_text("long", 20_000, per_line=40) + "\nAll rights reserved.")]
        * 2
    )
    scanned_df = scan_licences(with_conflicting_columns(documents(spark, rows)), model)
    actual = scanned_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert [row[:2] for row in actual if row.findings] == [(1, ["proprietary"])] * 2
    scanned_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, fit_licence_model(empty_df, examples=500)).isEmpty()
