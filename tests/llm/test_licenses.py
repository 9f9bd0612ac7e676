"""Tests for license family classification of notices worded differently from the templates."""

import pytest

from holdfast.llm.licenses import LicenseModel, scan_licenses
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

# Synthetic notices and sentences, none of which is a template.
EXPECTED_LICENSES = {
    "This code is distributed under the MIT license; see the file.": ["mit"],
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Made available under the Apache License,\nVersion 2.0, by its authors.": [
        "apache"
    ],
    "You can share it under the GNU General Public License, version 2.": ["gpl"],
    "The parser is covered by the GNU Lesser General Public License.": ["lgpl"],
    "The photos are licensed under CC BY-NC 4.0 unless noted.": ["cc-by-nc"],
    "The maps are licensed under CC BY-SA 4.0 unless noted.": ["cc-by-sa"],
    "The songs are licensed under CC BY-ND 4.0 unless noted.": ["cc-by-nd"],
    "The data are licensed under CC BY 4.0 unless noted.": ["cc-by"],
    "// SPDX-License-Identifier: MPL-2.0": ["mpl"],
    f"{prose(1, 90)}. Released under the MIT License. {prose(2, 90)}": ["mit"],
    "Licensed under the Frobnicator License, Version 2.0.": ["unknown"],
    "Released under the Frobnicator License.": ["unknown"],
    "All rights reserved.\nReleased under the MIT License.": ["mit", "proprietary"],
    "All of the seats were reserved, and the public was not let in.": [],
    "Sie fährt mit dem Rad.": [],
    prose(999, 300): [],
}


@pytest.fixture(scope="module")
def model(spark) -> LicenseModel:
    def generate_text(doc_id: int) -> str:
        notice = "\nReleased under the MIT License." * (doc_id % 10 == 0)
        return f"The {prose(doc_id, 20)} of {prose(-doc_id, 9)}.{notice}"

    return LicenseModel.fit(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id)) for doc_id in range(600)]
        ),
        500,
    )


def test_classifies_unseen_notices_by_license_family(spark, model):
    results = model.scan(
        create_documents_df(spark, enumerate(EXPECTED_LICENSES))
    ).collect()
    assert {row.text: row.families for row in results} == EXPECTED_LICENSES


def test_prediction_without_template_match_is_unknown(spark, model):
    docs_df = create_documents_df(spark, [(1, "Apache license? Except in compliance.")])
    [notice] = model.scan(docs_df).first().notices
    assert (notice.predicted, notice.family) == ("apache", "unknown")
    assert notice.probability > model.min_confidence and notice.template_share < 0.7


def test_detects_notice_at_end_of_long_text_and_none_in_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT}\nAll rights reserved.")]
    *edge_case_rows, long_text_row = model.scan(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert [(row.families, row.notices, row.label) for row in edge_case_rows] == [
        ([], [], "mine")
    ] * len(edge_case_rows)
    assert [(notice.paragraph, notice.family) for notice in long_text_row.notices] == [
        (4000, "proprietary")
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    plan = get_physical_plan(model.scan(create_documents_df(spark, [(1, "a")])))
    assert "Python" not in plan and "Exchange" not in plan


def test_handles_empty_input(spark):
    assert (
        scan_licenses(
            with_conflicting_columns(create_documents_df(spark, []))
        ).collect()
        == []
    )
