"""Tests for the licence classifier on held-out wording. All notices and companies are fictional."""

import json
import textwrap
from dataclasses import asdict

import pytest
from pyspark.sql.functions import regexp_extract

from ranktide.llm.licence_catalog import FAMILIES, LicenceFamily
from ranktide.llm.licences import LicenceModel, scan_licences, train_licence_model
from tests.llm.support import make_dataframe, generate_prose, with_conflicting_columns
from tests.support.results import collect_records, values

HELD_OUT = {
    "The code in this repository comes with the MIT license.": "MIT",
    "to any person obtaining a copy of this software and associated documentation": "MIT",
    "Everything here is made available under Apache License 2.0": "Apache",
    "This tool is covered by version 2 of the GNU General Public License.": "GPL",
    "The library falls under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is published under the GNU Affero General Public License.": "AGPL",
    "# spdx-license-identifier: bsd-3-clause": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by a reader, shared as CC BY 4.0.": "CC-BY",
    "Content is offered under CC BY-SA 4.0 unless otherwise noted.": "CC-BY-SA",
    "Figures may be reused (CC BY-NC-SA 3.0).": "CC-BY-NC",
    "© 1998-2024 Widget Works. ALL RIGHTS RESERVED": "all-rights-reserved",
    "Copyright 2011 Widget Works. All rights reserved. Licensed under the Apache License.": "Apache",
    "Licensed under the Widget Works Evaluation License.": "unknown",
    "This program is free software; you can redistribute it and/or modify\nit on the same terms as Widget.": "unknown",
    "The pilot's license was renewed under the new rules.": "unknown",
    "Researchers at MIT released a study of the general public.": "unknown",
    "We use Apache Spark, version 4.0.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return train_licence_model(spark.read.parquet(f"{tiny_dir}/documents.parquet"))


def test_classifies_held_out_notices_and_labels_hard_negatives_unknown(spark, model):
    predictions = values(
        scan_licences(make_dataframe(spark, enumerate(HELD_OUT), "documents"), model),
        "licence",
        order=["doc_id"],
    )
    assert dict(zip(HELD_OUT, predictions)) == HELD_OUT


def test_detects_all_notices_in_held_out_documents_without_false_positives(
    spark, sample_dir, model
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    cited = regexp_extract(
        "text", "Apache|MIT(?= License)|GNU|CC BY-NC|All rights", 0
    ).alias("cited")
    predictions = (
        scan_licences(documents, model)
        .join(documents, "doc_id")
        .select(cited, "licence")
        .distinct()
    )
    assert values(predictions, "cited", "licence") == [
        ("", "unknown"),
        ("All rights", "all-rights-reserved"),
        ("Apache", "Apache"),
        ("CC BY-NC", "CC-BY-NC"),
        ("GNU", "GPL"),
        ("MIT", "MIT"),
    ]


def test_handles_edge_case_rows_and_notices_in_long_texts(spark, model):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{notice}\n{generate_prose(1)}\nAll rights reserved.\n{notice}"),
    ]
    rows += [(None, f"{generate_prose(2, 100_000)} {notice} {generate_prose(3)}")] * 2
    restored_model = LicenceModel(**json.loads(json.dumps(asdict(model))))
    predictions = collect_records(
        scan_licences(
            with_conflicting_columns(make_dataframe(spark, rows, "documents")),
            restored_model,
        ),
        "doc_id",
    )
    assert [
        (
            row["licence"],
            row["licences"],
            [finding["paragraph"] for finding in row["findings"]],
        )
        for row in predictions
    ] == [
        *[("MIT", ["MIT"], [0])] * 2,
        *[("unknown", [], [])] * 2,
        ("MIT", ["MIT", "all-rights-reserved"], [0, 2, 3]),
    ]


def test_first_grant_takes_precedence_over_reserved_rights_and_bundled_licences(
    spark, model
):
    reserved = "Copyright 2011 Widget Works.\nAll rights reserved."
    grant = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
    bundled = "\n".join(
        ["One part is licensed under the GNU General Public License."] * 3
    )
    texts = [reserved, f"{reserved}\n{grant}", f"{reserved}\n{grant}\n{bundled}"]
    predictions = scan_licences(
        make_dataframe(spark, enumerate(texts), "documents"), model
    )
    assert values(predictions, "licence", "licences", order=["doc_id"]) == [
        ("all-rights-reserved", ["all-rights-reserved"]),
        ("BSD", ["all-rights-reserved", "BSD"]),
        ("BSD", ["all-rights-reserved", "BSD", "GPL"]),
    ]


def test_hard_wrapped_notice_is_classified_as_one_paragraph(spark, model):
    header = (
        "{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version."
    )
    expected = {
        textwrap.fill(
            header.format(subject, variant),
            width,
            initial_indent=prefix,
            subsequent_indent=prefix,
        ): family
        for variant, family in {
            "Affero ": "AGPL",
            "Lesser ": "LGPL",
            "Library ": "LGPL",
            "": "GPL",
        }.items()
        for subject in ("This program", "This library", "Widget")
        for width, prefix in (
            (30, ""),
            (52, "# "),
            (64, " * "),
            (70, ""),
            (80, "// "),
            (1000, ""),
        )
    }
    predictions = collect_records(
        scan_licences(make_dataframe(spark, enumerate(expected), "documents"), model),
        "doc_id",
    )
    assert [(row["licence"], row["licences"]) for row in predictions] == [
        (family, [family]) for family in expected.values()
    ]


def test_matches_names_across_lines_without_merging_adjacent_notices(spark, model):
    expected = {
        "Widget.\n\nReleased under the MIT\r\nLicense.": [(2, "MIT")],
        "Widget\nLicense: MIT\nLicense: GPL-3.0\nLicense: LGPL-2.1": [
            (1, "MIT"),
            (2, "GPL"),
            (3, "LGPL"),
        ],
        "GNU General Public License\nGNU Affero General Public License": [
            (0, "GPL"),
            (1, "AGPL"),
        ],
        "License: MIT\nPermission to use, copy, modify, and distribute this software for any\n"
        "purpose with or without fee is hereby granted, provided that the above\n"
        "copyright notice and this permission notice appear in all copies.": [
            (0, "MIT"),
            (1, "ISC"),
        ],
    }
    predictions = collect_records(
        scan_licences(make_dataframe(spark, enumerate(expected), "documents"), model),
        "doc_id",
    )
    assert [
        [(finding["paragraph"], finding["family"]) for finding in row["findings"]]
        for row in predictions
    ] == [*expected.values()]


def test_prediction_without_template_match_leaves_licence_unknown(spark):
    model = LicenceModel(
        ["unknown", "X"],
        [0.0, -2.0],
        {"x": [0.0, 3.0], "x terms": [0.0, 1.0]},
        [[], [["x terms"]]],
    )
    documents = make_dataframe(spark, enumerate(["x x", "X terms"]), "documents")
    unconfirmed, confirmed = collect_records(scan_licences(documents, model), "doc_id")
    assert unconfirmed["licence"] == "unknown" and unconfirmed["findings"] == [
        {
            "paragraph": 0,
            "family": "X",
            "probability": pytest.approx(0.731059),
            "similarity": 0,
            "confirmed": False,
        }
    ]
    assert (confirmed["licence"], confirmed["probability"]) == (
        "X",
        pytest.approx(0.880797),
    )


def test_trains_with_custom_families_and_labelled_paragraphs(spark):
    families = {
        "MIT": FAMILIES["MIT"],
        "house": LicenceFamily(("Widget House Terms", "House Terms 2")),
    }
    examples = [("Shared on Widget House Terms.", "house"), (None, "MIT")]
    labelled = make_dataframe(spark, examples, "paragraph string, family string")
    documents = make_dataframe(
        spark,
        enumerate(["Yours under the Widget House Terms!", generate_prose(1)]),
        "documents",
    )
    model = train_licence_model(documents, families, labelled)
    assert values(scan_licences(documents, model), "licence", order=["doc_id"]) == [
        "house",
        "unknown",
    ]
