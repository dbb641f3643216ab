"""Tests for the license scanner on synthetic notices that are not in its training data."""

import pytest

from shelfworth.llm.licenses import fit_license_classifier, scan_licenses
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_edge_case_rows,
    create_documents_df,
)

UNSEEN_LICENSE_CASES = {
    "Our parser ships under the MIT licence, so enjoy.": ["MIT"],
    "// Copyright 1999 Nobody. All rights reserved.\n// Use is subject to a BSD-style license.": [
        "BSD",
        "proprietary",
    ],
    "Licensed under the Apache\nLicense, Version 2.0 (the 'License').": ["Apache"],
    "You may copy it by the rules of the GNU General Public License v3 or later.": [
        "GPL"
    ],
    "The library comes with the GNU Lesser General Public License.": ["LGPL"],
    "Server code: AGPL-3.0-only.": ["AGPL"],
    "Photo by nobody (CC BY 4.0).": ["CC-BY"],
    "Map data shared as CC-BY-NC-SA 4.0!": ["CC-BY-NC-SA"],
    "LICENSED UNDER CC BY-NC 4.0.": ["CC-BY-NC"],
    "© 2031 Personne. Tous droits réservés.": ["proprietary"],
    "Code: MIT License.\nPictures: CC BY-SA 3.0.\nFonts: MIT License.": [
        "CC-BY-SA",
        "MIT",
    ],
    "Her license was suspended under the new public safety law.": [],
    "The Apache helicopter was reserved for the general.": [],
    "Licensed under the Imaginary Widget License.": [],
}

GNU_HEADER_TEMPLATE = (
    "This is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "as published by the Free Software Foundation."
)
MULTI_LICENSE_CASES = {
    "Licensed under the Apache License, Version 2.0 or the MIT License.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: BSD-3-Clause\n"
    "SPDX-License-Identifier: GPL-2.0": ["BSD", "GPL", "MIT"],
    "Licensed under the Mozilla Public thing, v. 2.0, or GPLv3.": ["GPL"],
    "Licensed under CC BY or CC BY-NC.": ["CC-BY", "CC-BY-NC"],
    "Text under CC BY-SA 4.0 and pictures under CC BY-NC 4.0.": [
        "CC-BY-NC",
        "CC-BY-SA",
    ],
    "Use the GNU General Public License or the GNU Lesser General Public License.": [
        "GPL",
        "LGPL",
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
        "CC-BY-NC-SA"
    ],
    GNU_HEADER_TEMPLATE.format("Lesser General Public License"): ["LGPL"],
    GNU_HEADER_TEMPLATE.format("General Public License"): ["GPL"],
    GNU_HEADER_TEMPLATE.format("GPL"): ["GPL"],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_license_classifier(
        create_documents_df(spark, make_edge_case_rows(), clashing=True)
    )


def test_detects_unseen_notices_in_short_and_long_texts(spark, classifier):
    generator = TextGenerator(8)
    texts = [
        *UNSEEN_LICENSE_CASES,
        *(
            f"{generator.text(5_000)}\n{notice}\nThe end."
            for notice in UNSEEN_LICENSE_CASES
        ),
    ]
    results = sorted(
        scan_licenses(
            create_documents_df(spark, enumerate(texts)), classifier
        ).collect()
    )
    assert [row.licenses for row in results] == [*UNSEEN_LICENSE_CASES.values()] * 2

    row = results[len(UNSEEN_LICENSE_CASES)]
    (finding,) = row.findings
    assert row.text.encode()[finding.start : finding.end].decode() == texts[0] + "\n"
    assert 0.5 < finding.probability <= 1 and finding.template_match == 1


def test_detects_multiple_families_and_ignores_nested_matches(spark, classifier):
    results = scan_licenses(
        create_documents_df(spark, enumerate(MULTI_LICENSE_CASES)), classifier
    ).collect()
    assert {row.text: row.licenses for row in results} == MULTI_LICENSE_CASES


def test_predicted_license_requires_template_match(spark, classifier):
    docs_df = create_documents_df(
        spark, [(1, "Licensed under the Mozilla Public thing, v. 2.0")]
    )
    (row,) = scan_licenses(docs_df, classifier).collect()
    assert [finding.family for finding in row.findings] == [
        "MPL"
    ] and row.licenses == []


def test_edge_case_rows_have_no_licenses_and_preserve_columns(spark, classifier):
    results = scan_licenses(
        create_documents_df(spark, make_edge_case_rows(), clashing=True), classifier
    ).collect()
    assert [(row.licenses, row.findings) for row in results] == [([], [])] * len(
        make_edge_case_rows()
    )
    assert all(
        row[name] == row.source for row in results for name in CONFLICTING_COLUMNS
    )
