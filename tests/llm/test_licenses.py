from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import queries
from spokehouse.llm.license_notices import generate_training_paragraphs
from spokehouse.llm.licenses import scan_licenses, train_license_model
from tests.llm import corpus
from tests.support import get_sample_data_dir, get_physical_plan

# The notices in the sample documents, mapped to their expected licenses.
SAMPLE_NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model():
    return train_license_model()


# The notices and copyright holders are fictional test data.
@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This project is licensed under the MIT licence - see the file for details.",
            ["MIT"],
        ),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache"]),
        ("Copyright (c) 2031 Example Ltd. ALL RIGHTS RESERVED.", ["proprietary"]),
        (
            "# This library is free software; you can redistribute it and/or\n"
            "# modify it under the terms of the GNU Lesser General Public\n# License.",
            ["LGPL"],
        ),
        ("Our photos are released under CC BY-SA 4.0 unless noted.", ["CC-BY-SA"]),
        ("Our photos are released under CC BY 4.0 unless noted.", ["CC-BY"]),
        (
            "This work is licensed under the Frobnitz Public License, version 3.",
            ["unknown"],
        ),
        ("Released under the Quuxware License.", ["unknown"]),
        ("She lost her license and walked to the public library under the rain.", []),
        (
            "The rights of all the people in this work are the subject of a general study.",
            [],
        ),
    ],
)
def test_classifies_text_not_seen_in_training(model, text, expected):
    (notices,) = model.notices(pa.array([text])).to_pylist()
    assert [notice["license"] for notice in notices] == expected


def test_probabilities_are_calibrated_on_unseen_examples(model):
    texts, labels = zip(*generate_training_paragraphs(100, seed=1))
    results = zip(model.notices(pa.array(texts)).to_pylist(), labels)
    pairs = [
        (n["probability"], n["predicted"] == label)
        for notices, label in results
        for n in notices
    ]
    confidence, accuracy = np.mean(pairs, axis=0)
    assert accuracy > 0.95 and confidence == pytest.approx(accuracy, abs=0.02)


def test_prediction_without_template_match_is_reported_as_unknown(model):
    ((notice,),) = model.notices(pa.array(["GNU Affero AGPL AGPL-3.0"])).to_pylist()
    assert (notice["predicted"], notice["license"]) == ("AGPL", "unknown")


def test_detects_licenses_in_sample_documents_without_shuffle(spark):
    findings = queries.license_findings(spark, get_sample_data_dir("sf0.1"))
    assert "Exchange" not in get_physical_plan(findings)
    expected = [
        (
            row[0],
            ",".join(
                name for notice, name in SAMPLE_NOTICES.items() if notice in row[1]
            ),
        )
        for row in corpus.read_sample_documents("sf0.1")
    ]
    corpus.assert_rows_equal(findings.select("doc_id", "licenses"), expected)


def test_edge_case_rows_have_no_notices_and_spans_use_character_offsets(spark, model):
    mit = "Released under the MIT License."
    unknown = "Released under the Quuxware License."
    text = f"Ünïcödé 😀.\n{unknown}\n{corpus.generate_text(0, 30_000)}.\n\n{mit}"
    docs = corpus.documents(spark, [*corpus.make_edge_case_rows(), (99, text)])
    *unlicensed_rows, licensed_row = scan_licenses(
        corpus.with_conflicting_columns(docs), model
    ).collect()
    assert unlicensed_rows == [
        (row[0], "none", None, [], []) for row in corpus.make_edge_case_rows()
    ]
    assert (licensed_row.license, licensed_row.licenses) == ("MIT", ["MIT", "unknown"])
    assert [text[n.start : n.start + n.length] for n in licensed_row.notices] == [
        unknown,
        mit,
    ]


def test_empty_table(spark, model):
    assert scan_licenses(corpus.documents(spark, []), model).isEmpty()
