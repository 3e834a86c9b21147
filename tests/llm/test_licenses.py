"""Test license rules on typical statements, and suppression and report counts against brute force."""

import random
import re

import pytest

from meterline.llm.licenses import NO_LICENSE, LicenseScanner, Rule, standard_rules
from meterline.llm.queries import license_scan
from meterline.sources.tables import read_table
from tests.llm.support import collect_by_id, make_corpus

LICENSE_STATEMENTS = {
    "Released under the MIT License.": {"mit"},
    "SPDX-License-Identifier: MIT": {"mit"},
    "SPDX-License-Identifier: MIT-0": {"mit-0"},
    "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": {
        "gpl-2.0-or-later",
        "classpath-exception",
    },
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "http://www.apache.org/licenses/LICENSE-2.0": {"apache-2.0"},
    "the GNU General Public License, version 3.": {"gpl-3.0"},
    "the GNU Lesser\n * General Public License v2.1": {"lgpl-2.1"},
    "the GNU Lesser General Public License, version 2": {"lgpl-2.0"},
    "version 3 of the GNU Affero General Public License": {"agpl"},
    "the GNU Affero General Public License as published by the Free Software Foundation, either "
    "version 3 of the License, or (at your option) any later version": {
        "agpl-3.0-or-later"
    },
    "the GNU Affero General Public License as published by the Free Software Foundation, "
    "version 3": {"agpl-3.0"},
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa-4.0"},
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": {"cc-by-nc-nd-4.0"},
    "https://creativecommons.org/licenses/by-sa/": {"cc-by-sa"},
    "Dual licensed: 3-clause BSD license or MPL 2.0": {"bsd-3-clause", "mpl-2.0"},
    "Copyright (c) 2021. All rights reserved.": {
        "copyright-notice",
        "all-rights-reserved",
    },
    "Tous droits réservés.": {"all-rights-reserved"},
    "Released under the “MIT License”—see below.": {"mit"},
    "Text: CC\u00a0BY\u2011SA\u00a04.0": {"cc-by-sa-4.0"},
    "« Tous droits réservés », sauf — Apache License …": {
        "all-rights-reserved",
        "apache",
    },
    "本项目（MIT License）。": {"mit"},
    "This file is not licensed under the GNU General Public License, version 2.": set(),
    "Submit licenses to the apache tribe, mit freundlichen Grüßen.": set(),
}


@pytest.mark.parametrize("statement", LICENSE_STATEMENTS)
def test_most_specific_rule_takes_precedence(statement):
    _, detections = LicenseScanner(standard_rules()).scan(statement.encode())
    labels = {detection.label for detection in detections if not detection.suppressed}
    assert labels - {NO_LICENSE} == LICENSE_STATEMENTS[statement]


def test_unicode_punctuation_does_not_shift_word_offsets():
    n_words, (detection,) = LicenseScanner(standard_rules()).scan(
        "a—b — “MIT License” c".encode()
    )
    assert (n_words, detection.phrase, detection.start_word, detection.end_word) == (
        5,
        "“mit license”",
        2,
        4,
    )


def test_every_pattern_alternative_contains_rule_keyword():
    rules = standard_rules()
    assert len(rules) > 200
    for rule in rules:
        assert not re.compile(rule.pattern).groups
        alternatives = re.split(r"\|(?![^(]*\)|.*\)\(\?: licen)", rule.pattern)
        assert all(
            re.search(rf"\b{rule.keyword}\b", text) for text in alternatives
        ), rule


@pytest.mark.parametrize("seed", range(30))
def test_suppression_matches_pairwise_comparison(seed):
    rng = random.Random(seed)
    phrases = [" ".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(8)]
    rules = [
        Rule(str(n), p[0], p, rng.randrange(3), 1.0) for n, p in enumerate(phrases)
    ]
    _, detections = LicenseScanner(rules).scan(
        " ".join(rng.choices("ab", k=40)).encode()
    )

    def get_precedence(hit) -> tuple:
        return (
            rules[int(hit.label)].priority,
            hit.end_word - hit.start_word,
            -int(hit.label),
        )

    for hit in detections:
        enclosing = [
            d
            for d in detections
            if d.start_word <= hit.start_word and hit.end_word <= d.end_word
        ]
        assert hit.suppressed == any(
            get_precedence(other) > get_precedence(hit) for other in enclosing
        )


def test_report_counts_all_literal_license_names(spark, tiny_dir, tmp_path):
    texts = [row.text for row in read_table(spark, tiny_dir, "documents").collect()]
    texts += [*LICENSE_STATEMENTS, None]
    texts += ["MIT_license mit\x00LICENSE apache license", "émit license MİT license"]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    names = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    for doc_id, row in collect_by_id(license_scan(spark, str(tmp_path))).items():
        words = re.findall(
            r"[^\x00-/:-`{-\x7f]+", (texts[doc_id] or "").encode().lower().decode()
        )
        labels_by_offset = {
            start: label
            for start in range(len(words))
            for label, name in names.items()
            if words[start : start + len(name.split())] == name.split()
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert row.labels == ",".join(
            sorted({*labels_by_offset.values(), *row.licenses})
        )
        assert (0 < row.score <= 1) == bool(row.licenses)
