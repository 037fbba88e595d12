"""Tests for license detection. All scanned files are synthetic."""

import math
import re
from collections import Counter

import pytest

from ledgerloom.llm.license_templates import RIGHTS_RESERVED, LICENSE_TEMPLATES
from ledgerloom.llm.licenses import UNRECOGNISED, scan_licenses, standard_templates
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import generate_text, to_sorted_tuples, add_conflicting_columns

APACHE_HEADER = """# Copyright 2020 Nobody. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import os"""
MIT_FILE = f"Copyright (c) 2020 Nobody\n\n{LICENSE_TEMPLATES['MIT'][2]}\n\nTHE SOFTWARE IS PROVIDED AS IS."
LONG_TEXT = f"{generate_text(0, 50_000)}\nLicensed under CC BY-NC 4.0."
GPL_LINE = "This work is licensed under the GNU General Public License, version 3."


def run_license_scan(spark, rows, templates_df=None, **options):
    files_df = add_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, path string, text string")
    )
    return scan_licenses(files_df, templates_df or standard_templates(spark), **options)


def test_file_uses_own_license_or_inherits_from_nearest_directory(spark):
    cases = [
        ("a/LICENSE", MIT_FILE, "MIT", "license_file", "a/LICENSE"),
        ("a/COPYING", "see the other file", UNRECOGNISED, "license_file", "a/COPYING"),
        ("a/x/y/z.py", None, "MIT", "inherited", "a/LICENSE"),
        ("a/x/y/z.py", None, "MIT", "inherited", "a/LICENSE"),
        (
            "a/license.py",
            "a driving license costs a lot in town",
            "MIT",
            "inherited",
            "a/LICENSE",
        ),
        ("a/own.py", APACHE_HEADER, "Apache-2.0", "header", "a/own.py"),
        ("a/lib/COPYING.txt", GPL_LINE, "GPL-3.0", "license_file", "a/lib/COPYING.txt"),
        ("/a//lib/deep/f.c", "", "GPL-3.0", "inherited", "a/lib/COPYING.txt"),
        ("a/library/f.c", "", "MIT", "inherited", "a/LICENSE"),
        ("a/odd/LICENSE.md", None, UNRECOGNISED, "license_file", "a/odd/LICENSE.md"),
        ("a/odd/f.c", "", UNRECOGNISED, "inherited", "a/odd/LICENSE.md"),
        ("b/long", LONG_TEXT, "CC-BY-NC-4.0", "header", "b/long"),
        ("b/f.c", "int main;", None, None, None),
        (None, "All rights reserved.", RIGHTS_RESERVED, "header", None),
        ("", "nothing", None, None, None),
    ]
    result_df = run_license_scan(
        spark, [(None, path, text) for path, text, *_ in cases]
    )
    expected = [(path, *result) for path, _, *result in cases]
    assert to_sorted_tuples(
        result_df, "path", "license", "origin", "license_path"
    ) == to_sorted_tuples(expected)


def test_cosine_similarity_matches_tfidf_reference(spark):
    template_texts = {
        "A": "free license for all all",
        "B": "closed license",
        "C": "closed license",
    }
    texts = ["a license free for free", "closed license", "license for closed shops"]
    doc_freq = Counter(
        word for text in template_texts.values() for word in set(text.split())
    )

    def compute_normalized_tfidf(text):
        counts = Counter(re.findall("[a-z]+", text))
        idf = {word: math.log(4 / (1 + doc_freq[word])) + 1 for word in counts}
        weights = {word: (1 + math.log(tf)) * idf[word] for word, tf in counts.items()}
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def find_best_match(text):
        cosines = {
            name: sum(
                weight * compute_normalized_tfidf(text).get(word, 0)
                for word, weight in compute_normalized_tfidf(template).items()
            )
            for name, template in template_texts.items()
        }
        return max(cosines, key=cosines.get), pytest.approx(max(cosines.values()))

    rows = [*template_texts.items(), (None, None)]
    templates_df = create_local_dataframe(spark, rows, "license string, text string")
    result_df = run_license_scan(
        spark,
        [(n, "f", text) for n, text in enumerate(texts)],
        templates_df,
        min_cosine=0,
    )
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert to_sorted_tuples(result_df, "doc_id", "license", "cosine") == expected


def test_each_builtin_template_matches_its_own_license(spark):
    rows = [
        (0, name, f"Some title\n{text}")
        for name, texts in LICENSE_TEMPLATES.items()
        for text in texts
    ]
    assert all(
        row.path == row.license for row in run_license_scan(spark, rows).collect()
    )


def test_detects_license_in_paraphrased_notices(spark):
    notices = {
        "MIT": "Released under the MIT License.",
        "MPL-2.0": "This file is licensed under the Mozilla Public License 2.0.",
        "EPL-2.0": "Provided under the terms of the Eclipse Public License, version 2.0.",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-only",
    }
    result_df = run_license_scan(spark, [(0, *notice) for notice in notices.items()])
    assert to_sorted_tuples(result_df, "path", "license") == to_sorted_tuples(
        [(name, name) for name in notices]
    )


def test_empty_input_returns_no_rows(spark):
    assert run_license_scan(spark, []).count() == 0
