"""Test the licence classifier on held-out notices. All copyright holders are fictional."""

from __future__ import annotations

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from wattloom.llm.licence_notices import UNKNOWN_FAMILY, generate_labelled_notices
from wattloom.llm.licences import LicenceClassifier

HELD_OUT_NOTICES = {
    "Copyright 2019 Example Ltd, made available under the Apache License, Version 2.0": "Apache",
    "You can redistribute it under the terms of the GNU General Public License, version 3.": "GPL",
    "This library is covered by the GNU Lesser General Public License": "LGPL",
    "the code in this folder is under the mit license": "MIT",
    "Photo by A. Sample, CC BY-NC 4.0": "CC-BY-NC",
    "Content is shared as CC BY-SA 4.0 unless noted": "CC-BY-SA",
    "Course notes shared under CC BY-NC-SA 4.0 by their teacher": "CC-BY-NC-SA",
    "This is an open access article under the CC BY-NC-ND license": "CC-BY-NC-ND",
    "Image: A. Sample, CC BY 2.0": "CC-BY",
    "https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA",
    "See http://www.apache.org/licenses/LICENSE-2.0": "Apache",
    "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "// SPDX-License-Identifier: LGPL-3.0-only": "LGPL",
    "(c) 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Distributed under the Boost Software License, Version 1.0": UNKNOWN_FAMILY,
    "The public may apply for a general fishing license.": UNKNOWN_FAMILY,
    "MIT researchers license their patents to industry.": UNKNOWN_FAMILY,
    "Send it to me and cc by Friday the whole team.": UNKNOWN_FAMILY,
    "Wir fahren mit dem Zug.": UNKNOWN_FAMILY,
}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, generate_text(n, 30)) for n in range(100)] + [
        (n, "Released under the MIT License.") for n in range(100, 150)
    ]
    return LicenceClassifier.fit(frame(spark, rows + make_edge_case_rows()))


def test_classifies_held_out_notices_without_false_positives(spark, classifier):
    assert not HELD_OUT_NOTICES.keys() & {
        text for _, text in generate_labelled_notices()
    }
    rows = [
        (n, f"{generate_text(500 + n, 40)}\n{notice}\n{generate_text(600 + n, 9)}")
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    results = classifier.scan(frame(spark, rows)).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_NOTICES, (row.licence for row in results)))
        == HELD_OUT_NOTICES
    )
    assert all(
        0 < finding.probability <= 1 and finding.paragraph == 1
        for row in results
        for finding in row.findings
    )


def test_finds_all_notices_in_long_document(spark, classifier):
    text = "\n".join(
        [
            "Released under the MIT License.",
            *(generate_text(n, 20) for n in range(2000)),
            "",
            "License: GPL-3.0",
        ]
    )
    row = classifier.scan(frame(spark, [(1, text)])).first()
    assert (row.n_paragraphs, row.licences) == (2002, ["GPL", "MIT"])
    assert [finding.paragraph for finding in row.findings] == [0, 2001]


def test_matches_clause_across_line_break(spark, classifier):
    wrapped_clauses = {
        "MIT": "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted if",
        "ISC": "Permission to use, copy, modify, and/or distribute this\nsoftware for any purpose with or without fee",
    }
    results = (
        classifier.scan(frame(spark, list(enumerate(wrapped_clauses.values()))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licences for row in results] == [[family] for family in wrapped_clauses]


def test_prediction_requires_template_match(spark, classifier):
    docs_df = frame(spark, [(1, "Permission is hereby granted, free of charge")])
    strict = classifier.scan(docs_df).first()
    lenient = classifier.scan(docs_df, min_similarity=0.3).first()
    assert (strict.findings[0].family, strict.licence, lenient.licence) == (
        "MIT",
        UNKNOWN_FAMILY,
        "MIT",
    )


def test_scan_marks_edge_cases_unknown_without_udfs_or_shuffle(spark, classifier):
    scanned_df = classifier.scan(frame(spark, make_edge_case_rows()).checkpoint())
    assert collect_row_counts(scanned_df, "licence", "size(findings)") == {
        (UNKNOWN_FAMILY, 0): len(make_edge_case_rows())
    }
    assert not any(
        node in get_executed_plan(scanned_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_save_and_load_preserves_scan_results(spark, classifier, tmp_path):
    docs_df = frame(spark, list(enumerate(HELD_OUT_NOTICES)))
    classifier.save(spark, tmp_path)
    loaded = LicenceClassifier.load(spark, tmp_path)
    columns = ["doc_id", "licence", "string(findings)"]
    assert collect_row_counts(loaded.scan(docs_df), *columns) == collect_row_counts(
        classifier.scan(docs_df), *columns
    )


def test_fit_on_empty_corpus_uses_builtin_notices(spark):
    classifier = LicenceClassifier.fit(frame(spark, []))
    assert classifier.scan(frame(spark, [])).collect() == []
    assert (
        classifier.scan(frame(spark, [(1, "All rights reserved.")])).first().licence
        == "proprietary"
    )
