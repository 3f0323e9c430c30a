import pytest

from embergrid.llm import licenses
from embergrid.llm.tables import load
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    random_text,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic license notices and hard negatives. None appear in the model's training data.
HELD_OUT = {
    "Copyright 2020 A. Person. The code is released under the MIT licence; see the file COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation, either version 3": "GPL",
    "The library is available under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "Our server is distributed under the GNU Affero General Public License.": "AGPL",
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License only.": "CC-BY-SA",
    "Photo by A. Person, licensed under CC BY 2.0.": "CC-BY",
    "Slides licensed under CC BY-NC 4.0 by their author.": "CC-BY-NC",
    "These notes are released under CC BY-NC-SA 4.0!": "CC-BY-NC-SA",
    "An open article, available under CC BY-NC-ND.": "CC-BY-NC-ND",
    "// SPDX-License-Identifier: BSD-3-Clause (see below)": "BSD",
    "© 2024 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "© Exemple, tous droits réservés.": "proprietary",
    "The data are released under CC0 for anyone to use.": "public-domain",
    "They renewed their fishing license in May.": "unknown",
    "MIT researchers released a new version of the robot.": "unknown",
    "The general opened the public library.": "unknown",
    "We reserved a table for all of us.": "unknown",
    "The font is licensed under the Open Font License.": "unknown",
    "The bar is licensed under the Alcohol Act.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.fit_license_model(spark)


def collect_license_scan(docs, model, *columns, **kwargs):
    return collect_rows(
        licenses.scan_licenses(docs, model, **kwargs).orderBy("doc_id").select(*columns)
    )


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    texts = [f"{random_text(1, 30)}\n{text}\n{random_text(2, 30)}" for text in HELD_OUT]
    rows = collect_license_scan(documents(spark, texts), model, "license")
    assert dict(zip(HELD_OUT, (family for (family,) in rows))) == HELD_OUT


def test_prediction_requires_template_match(spark, model):
    docs = documents(spark, ["see the Affero General Public text"])
    assert collect_license_scan(docs, model, "license", "n_unconfirmed") == [
        ("unknown", 1)
    ]
    assert collect_license_scan(docs, model, "license", min_similarity=0.1) == [
        ("AGPL",)
    ]


def test_detects_multiple_notices_and_notice_at_end_of_long_paragraph(spark, model):
    texts = [
        "Released under the MIT License.\nintro\nAll rights reserved.\nReleased under the MIT License.",
        f"{random_text(1, 300_000)} Licensed under the Apache License, Version 2.0.",
    ]
    rows = collect_license_scan(documents(spark, texts), model, "families", "n_notices")
    assert rows == [("MIT,proprietary", 3), ("Apache", 1)]


def test_blank_line_delimiter_keeps_hard_wrapped_notice_in_one_paragraph(spark, model):
    text = (
        "title\n\nRedistribution and use in source and binary\n"
        "forms, with or without\nmodification, are permitted"
    )
    assert collect_license_scan(
        documents(spark, [text]),
        model,
        "license",
        "paragraph_no",
        paragraph_break=r"\n\s*\n",
    ) == [("BSD", 1)]


def test_handles_edge_case_rows(spark, model):
    texts = [*["All rights reserved."] * 3, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, [None, 0, 0, *range(1, len(EDGE_CASE_TEXTS) + 1)])
    rows = collect_license_scan(
        with_conflicting_columns(docs, "license", "features", "label", "words"),
        model,
        "license",
        "n_notices",
    )
    assert rows == [("proprietary", 1)] * 3 + [("unknown", 0)] * len(EDGE_CASE_TEXTS)
    assert collect_license_scan(documents(spark, []), model, "license") == []
    assert "Python" not in get_executed_plan(licenses.classify_paragraphs(docs, model))


def test_detects_all_corpus_notices_without_false_positives(spark, data_dir, model):
    keyword_by_family = {
        "Apache": "Apache",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights",
    }
    texts = stored(data_dir, "documents", "text")
    expected = [
        (
            ",".join(
                family
                for family, keyword in keyword_by_family.items()
                if keyword in text
            ),
        )
        for (text,) in texts
    ]
    assert (
        collect_license_scan(load(spark, data_dir, "documents"), model, "families")
        == expected
    )
