"""Test the license scanner on held-out notices. All notices here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from claimsift.functions.literals import create_literal_df
from claimsift.llm.licenses import scan_licenses, train_scanner
from claimsift.llm.paragraph_classifier import UNKNOWN, ParagraphClassifier
from tests.comparing import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_prose

HELD_OUT = {
    "Our toolkit is open source, released under the MIT licence since 2019.": "MIT",
    "# Licensed under the Apache License, Version 2.0 (the 'License');\n"
    "# you may not use this file": "Apache",
    "The game is distributed under the terms of the GNU General Public License v2 or later.": "GPL",
    "This library is licensed under the GNU Lesser General Public License, see COPYING.": "LGPL",
    "The server code is released under the GNU Affero General Public License.": "AGPL",
    "Photo by A. Example, licensed under CC BY-SA 4.0, via the town archive.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC 4.0 by their author.": "CC-BY-NC",
    "Except where noted, content is licensed under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted provided that the following conditions\nare met:": "BSD",
    "© 2021 Example Press Ltd. ALL RIGHTS RESERVED": "proprietary",
    "This is free and unencumbered software, released into the public domain"
    " by its author.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "He taught physics at MIT for thirty years.",
    "Er kam mit dem Zug und ging mit uns nach Hause.",
    "The Apache people live in the south-west.",
    "Her driving license was suspended under the new law.",
    "The general public has rights, and some seats are reserved for it.",
    "This font is licensed under the Made-Up Font License.",
]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(doc_id, make_prose(60, doc_id)) for doc_id in range(300)]
    return documents(spark, rows + [(300, "Released under the MIT License.")] * 50)


@pytest.fixture(scope="module")
def scanner(corpus):
    return train_scanner(corpus)


def test_classifies_held_out_notices_without_false_positives(spark, scanner):
    expected = HELD_OUT | dict.fromkeys(NON_LICENSE_TEXTS, UNKNOWN)
    rows = [
        (doc_id, f"{make_prose(60, -doc_id)}\n{text}\n\n{make_prose(30, text)}")
        for doc_id, text in enumerate(expected)
    ]
    actual = dict(
        collect_rows(
            scan_licenses(documents(spark, rows), scanner), "doc_id", "license"
        )
    )
    assert {text: actual[doc_id] for doc_id, text in enumerate(expected)} == expected


def test_finding_offsets_match_paragraphs_in_long_text(spark, scanner):
    notices = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0."]
    text = "\n".join([notices[0], "😀 " + make_prose(50_000, "between"), notices[1]])
    scanned = collect_rows(
        scan_licenses(documents(spark, [(1, text), *make_edge_case_rows()]), scanner)
    )
    [(doc_id, _, families, findings)] = [row for row in scanned if row[1] != UNKNOWN]
    assert len(scanned) == 1 + len(make_edge_case_rows()) and (doc_id, families) == (
        1,
        ["CC-BY-NC", "MIT"],
    )
    assert [text[finding["start"] : finding["end"]] for finding in findings] == notices


def test_prediction_without_matching_template_is_not_confirmed(spark, corpus):
    notice = "Shared under house rules, edition {}."
    labelled_df = create_literal_df(
        spark,
        [(notice.format(n), "house") for n in range(60)],
        "text string, family string",
    )
    [[(family, _, _, probability, _, confirmed)]] = train_scanner(
        corpus, labelled_df
    ).findings([notice.format(99)])
    assert (family, confirmed) == ("house", False) and probability > 0.9


def test_classifier_probabilities_are_calibrated():
    rng = np.random.default_rng(0)
    positive_rates = {"seldom so": 0.2, "often so": 0.7, "never that": 0.0}
    texts = list(positive_rates) * 1000
    labels = [
        "known" if rng.random() < positive_rates[text] else UNKNOWN for text in texts
    ]
    probabilities = ParagraphClassifier.train(texts, labels).probabilities(
        pa.array(list(positive_rates))
    )
    assert probabilities[:, 1] == pytest.approx(list(positive_rates.values()), abs=0.05)
