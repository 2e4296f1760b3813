"""Tests for license detection. Inline notices are synthetic and worded differently from the model's training data."""

import math
import textwrap

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.licenses import (
    TOKEN,
    UNKNOWN,
    LicenseModel,
    scan_licenses,
    train_license_model,
)
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, prose

NOTICES = {
    "This project is made available under the MIT Licence (see COPYING).": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining a copy of this font": "MIT",
    ' * Licensed to you under the Apache License, Version 2.0 (the "License");': "Apache",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License.": "GPL",
    "It is covered by version 3 of the GNU Lesser General Public License.": "LGPL",
    "Our server code falls under the GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by A. Nobody, CC BY 2.0": "CC-BY",
    "Posts are shared as CC BY-SA 4.0.": "CC-BY-SA",
    "Slides: Creative Commons Attribution-NonCommercial 3.0 Unported": "CC-BY-NC",
    "The recording is CC BY-ND.": "CC-BY-ND",
    "© 2031 Nobody Ltd. ALL RIGHTS RESERVED": "proprietary",
    "© Niemand GmbH, alle Rechte vorbehalten": "proprietary",
    "The data set is offered under CC0 1.0 Universal.": "public-domain",
    "The parser comes under the ISC licence.": "ISC",
    "These materials are made available under the Eclipse Public License v2.0": "EPL",
    "Use is subject to the Boost Software License, Version 1.0.": "Boost",
}
GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "nobody objects."
)
NON_LICENSE_TEXTS = [
    "An Apache helicopter flew over the MIT campus.",
    "All the tables by the window were reserved.",
    "A fishing license costs ten dollars.",
    "The general spoke in public about human rights.",
    "Wir fahren mit dem Rad.",
    "Licensed under the Frobnitz License.",
    "The public watched the eclipse.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_unseen_notices_and_ignores_non_license_text(model, documents):
    texts = [*NOTICES, *NON_LICENSE_TEXTS, *EDGE_CASE_TEXTS]
    actual = dict(
        scan_licenses(documents(enumerate(texts)), model)
        .select("text", "licenses")
        .collect()
    )
    assert actual == {
        text: [NOTICES[text]] if text in NOTICES else [] for text in texts
    }


def test_paragraph_without_features_is_unknown(model):
    assert (model.bias < 0).all()


def test_handles_multiple_licenses_abbreviations_and_negations(model, documents):
    expected = {
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Code is under the Apache License 2.0, and the images are CC BY-NC 4.0.": [
            "Apache",
            "CC-BY-NC",
        ],
        "License: MIT": ["MIT"],
        "Released under the GPL.": ["GPL"],
        "SPDX-License-Identifier: LGPL-3.0-or-later": ["LGPL"],
        "The engine was enlarged to 250 cc by the factory.": [],
        "Licensed under the Apache License. Mit freundlichen Grüßen": ["Apache"],
        "All rights reserved.\nWe never use the MIT License here.": ["proprietary"],
        "All rights reserved.\nOur rivals prefer the MIT License.": [
            "MIT",
            "proprietary",
        ],
        "All rights reserved. Licensed under the MIT License.": ["MIT"],
    }
    assert (
        dict(
            scan_licenses(documents(enumerate(expected)), model)
            .select("text", "licenses")
            .collect()
        )
        == expected
    )


def reference_scores(text, model):
    """Yield each license family with its probability and best template similarity."""
    tokens = regex.findall(TOKEN, text.lower().replace("licence", "license"))
    ngrams = {*tokens, *map(" ".join, zip(tokens, tokens[1:]))}
    logits = model.bias + model.weights[
        [feature in ngrams for feature in model.features]
    ].sum(axis=0)
    for family, logit in zip(model.families, logits):
        similarities = [
            len(ngrams.intersection(template)) / len(template)
            for name, template in model.templates
            if name == family
        ]
        yield family, 1 / (1 + math.exp(-logit)), max(similarities)


def test_probabilities_match_reference_and_are_calibrated(model, documents):
    texts = [*NOTICES, *NON_LICENSE_TEXTS]
    scores = [
        (text, *score) for text in texts for score in reference_scores(text, model)
    ]
    result_df = scan_licenses(documents(enumerate(texts)), model).select(
        "text", F.inline("notices")
    )
    expected = [
        (*keys, round(prob, 4), round(similarity, 4))
        for *keys, prob, similarity in scores
        if prob > 0.5
    ]
    assert_same_rows(
        result_df.select("text", "family", "probability", "similarity"), expected
    )
    assert sum(prob for _, _, prob, _ in scores) == pytest.approx(len(NOTICES), rel=0.1)
    assert (
        sum(
            (prob - (NOTICES.get(text) == family)) ** 2
            for text, family, prob, _ in scores
        )
        / len(texts)
        < 0.05
    )


def test_probability_ties_are_broken_by_family_name(documents):
    families = ["Zed", "Best", "Alpha"]
    templates = [(family, ["shared"]) for family in families]
    tied_model = LicenseModel(
        families, ["shared"], np.array([[3.0, 4.0, 3.0]]), np.full(3, -1.0), templates
    )
    result = scan_licenses(documents([(1, "shared")]), tied_model).first()
    assert [notice.family for notice in result.notices] == ["Best", "Alpha", "Zed"]


def test_prediction_is_unconfirmed_without_template_match(model, documents):
    fragment_df = documents(
        [(1, "Redistributions of source code must retain the notice")]
    )
    result = scan_licenses(fragment_df, model).first()
    assert [(notice.family, notice.confirmed) for notice in result.notices] == [
        ("BSD", False)
    ]
    assert result.licenses == []


def test_scans_every_paragraph_of_every_row(model, documents):
    text = f"MIT License\n{prose(1, 200_000)}\n\nMIT License\n{prose(2, 5_000)} All rights reserved."
    conflicting_df = documents([(1, text), (1, text), (None, text)]).withColumns(
        {"notices": F.lit(1), "licenses": F.lit(2)}
    )
    result_df = scan_licenses(conflicting_df, model).select(
        "doc_id", "notices.paragraph", "licenses"
    )
    assert collect_sorted(result_df) == [
        (doc_id, [0, 3, 4], ["MIT", "proprietary"]) for doc_id in (None, 1, 1)
    ]


def test_joins_wrapped_lines_and_scans_list_items_separately(model, documents):
    notice = "Whoever finds this little program may pass it on under the GNU Lesser General Public License as they like."
    expected = {
        newline.join(
            textwrap.wrap(text, width, initial_indent=prefix, subsequent_indent=prefix)
        ): [family]
        for text, family in [(GRANT, "BSD"), (notice, "LGPL")]
        for width in (64, 72, 80)
        for prefix, newline in [("", "\n"), (" * ", "\n"), ("# ", "\r\n")]
    }
    items = (
        "the fonts in this folder come under the MIT License",
        "the icons under the Apache License",
    )
    expected["- {}\n- {}".format(*items)] = expected[
        "Fonts: {}\nIcons: {}".format(*items)
    ] = ["Apache", "MIT"]
    assert (
        dict(
            scan_licenses(documents(enumerate(expected)), model)
            .select("text", "licenses")
            .collect()
        )
        == expected
    )


def test_copyright_header_does_not_mark_open_license_as_proprietary(model, documents):
    header = "Copyright 2031 Nobody. All rights reserved.\n"
    expected = {
        f"{header * 2}\n{GRANT}": ["BSD"],
        header + "Some text.\n" * 10 + GRANT: ["BSD", "proprietary"],
        f"{GRANT}\n{header}": ["BSD", "proprietary"],
        header * 5_000: ["proprietary"],
    }
    assert (
        dict(
            scan_licenses(documents(enumerate(expected)), model)
            .select("text", "licenses")
            .collect()
        )
        == expected
    )


def test_document_is_labeled_with_first_license(spark, documents, tmp_path):
    text = "All rights reserved.\nMozilla Public License 2.0\nIt may be combined with the GNU General Public License."
    documents([(1, text), (2, None)]).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_notices(spark, str(tmp_path))
    assert collect_sorted(result_df, "doc_id", "license", "all_licenses") == [
        (1, "MPL", "GPL,MPL"),
        (2, UNKNOWN, ""),
    ]


def test_empty_input_returns_no_rows(model, documents):
    assert scan_licenses(documents([]), model).isEmpty()


def test_corpus_scan_matches_substring_search_without_shuffles_or_udfs(
    spark, data_dir, corpus
):
    phrases = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "gnu general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    result_df = queries.license_notices(spark, data_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    expected = {
        doc_id: [name for name, phrase in phrases.items() if phrase in text.lower()]
        for doc_id, text in corpus.items()
    }
    assert_same_rows(
        result_df.select("doc_id", "all_licenses"),
        [(doc_id, ",".join(licenses)) for doc_id, licenses in expected.items()],
    )
