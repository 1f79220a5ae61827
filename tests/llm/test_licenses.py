"""Test license notice detection and inheritance by directory. All files and copyright holders are fictional."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from tallyhouse.llm.license_templates import TEMPLATES
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.operators.frames import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.support import random_text, with_conflicting_columns

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"

WRAPPED_HEADER = """/*
 * Copyright 2031 Example Widgets. All rights reserved.
 *
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
 */
int main() {}"""


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return (
        scan_licenses(literal_table(spark, rows, FILE_SCHEMA), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_notices_anywhere_in_text(spark):
    expected = {
        notice: name for name, notices in TEMPLATES.items() for notice in notices
    }
    expected |= {
        f"# SPDX-License-Identifier: {name}\nimport os": name for name in TEMPLATES
    }
    expected |= {
        WRAPPED_HEADER: "GPL-2.0",
        f"{random_text(1, 100_000)}\nReleased under the MIT License.": "MIT",
        f"{random_text(2, 80)}. Widgets is LICENSED UNDER CC BY-NC 4.0. {random_text(3, 80)}": "CC-BY-NC-4.0",
        "She lost her driving license under the bridge.": None,
        "Nobody gave them permission to use the garden.": None,
        random_text(4, 50): None,
    }
    assert [
        row.license
        for row in run_license_scan(spark, [("a.txt", text) for text in expected])
    ] == list(expected.values())


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {"A": ["license to copy and copy freely"], "B": ["license to sell"]}
    text = "our license to copy freely"

    def count_terms(passage: str) -> Counter:
        words = re.findall("[a-z]+", passage.lower())
        return Counter([*words, *pairwise(words)])

    template_counts = [
        count_terms(line)
        for name, notices in templates.items()
        for line in (*notices, f"SPDX-License-Identifier: {name}")
    ]

    def vectorize(counts: Counter) -> dict:
        idf = {
            term: 1
            + math.log(4 / (sum(term in template for template in template_counts) or 4))
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(template_counts[0]).get(term, 0)
        for term, weight in vectorize(count_terms(text)).items()
    )
    (row,) = run_license_scan(spark, [("a.txt", text)], templates=templates)
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine))


def test_files_inherit_from_nearest_license_file(spark, as_if_huge):
    mit = f"Copyright 2031 Ann Example.\n\n{TEMPLATES['MIT'][-1]}"
    apache = TEMPLATES["Apache-2.0"][1]
    files = [
        ("repo/LICENSE", mit, "MIT", "repo/LICENSE"),
        ("repo/a/b/c/deep.py", None, "MIT", "repo/LICENSE"),
        (
            "repo/own.py",
            "All rights reserved.",
            "LicenseRef-Proprietary",
            "repo/own.py",
        ),
        ("repo/vendor/LICENSE-MIT", mit, "MIT", "repo/vendor/LICENSE-MIT"),
        (
            "repo/vendor/lib/Copying.txt",
            apache,
            "Apache-2.0",
            "repo/vendor/lib/Copying.txt",
        ),
        ("./repo//vendor/lib/x/y.py", "", "Apache-2.0", "repo/vendor/lib/Copying.txt"),
        (
            "repo/vendor/library/license_check.py",
            "pass",
            "MIT",
            "repo/vendor/LICENSE-MIT",
        ),
        ("repo/secret/LICENSE", "Ask first.", "NOASSERTION", "repo/secret/LICENSE"),
        ("repo/secret/z.py", "pass", "NOASSERTION", "repo/secret/LICENSE"),
        ("other/z.py", "pass", None, None),
        ("top.py", "pass", None, None),
        (None, "pass", None, None),
        (None, mit, "MIT", None),
        *((f"repo/hot/{n}.py", "pass", "MIT", "repo/LICENSE") for n in range(30)),
    ]
    result = run_license_scan(spark, [file[:2] for file in files])
    assert [(row.license, row.stated_in) for row in result] == [
        file[2:] for file in files
    ]


def test_handles_duplicate_rows_null_ids_and_ties(spark):
    rows = [
        (1, "LICENSE", "license one"),
        (1, "LICENSE", "license one"),
        (None, "a/b.txt", None),
        (2, "", ""),
    ]
    files = with_conflicting_columns(
        literal_table(spark, rows, FILE_SCHEMA), "license", "folder", "notice"
    )
    result = scan_licenses(files, {"B": ["license one"], "A": ["license one"]})
    assert collect_sorted_rows(result.select("doc_id", "license")) == [
        (1, "A"),
        (1, "A"),
        (2, "A"),
        (None, "A"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []) == []
