"""License scans on texts with whole, changed and partial templates."""

from __future__ import annotations

import re

import numpy as np

from parcelflow.llm import licenses as op


def scan(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted(tuple(r) for r in op.scan(docs, **options).collect())


def test_every_template_is_found_whole_with_its_place(spark):
    names = list(op.TEMPLATES)
    texts = [f"Été à lire.\n{op.TEMPLATES[n].upper()}\nmore words follow" for n in names]
    found = {(d, name): (share, a, b) for d, name, share, _, a, b in scan(spark, texts)}
    for i, name in enumerate(names):
        share, start, end = found[i, name]
        assert share == 1.0
        passage = texts[i][start:end]
        assert op.TEMPLATES[name].upper().startswith(passage)


def test_changed_words_lower_the_coverage_and_parts_are_left_out(spark):
    words = op.TEMPLATES["ISC"].split()
    changed = words[:10] + ["really", "truly"] + words[10:20] + words[22:]
    half = " ".join(words[: len(words) // 2])
    found = scan(spark, [" ".join(changed), half, None, "", "of the and", "x " * 50_000])
    left = re.findall("[A-Za-z]+", " ".join(words[:20] + words[22:]))
    assert [(d, name, matched) for d, name, _, matched, _, _ in found] == [(0, "ISC", len(left))]


def test_a_notice_given_twice_is_found_twice(spark):
    line = "Released under the MIT License.\n"
    found = scan(spark, [line + "some other words here\n" * 9 + line])
    assert [(name, a) for _, name, _, _, a, _ in found] == [
        ("MIT notice", 0), ("MIT notice", len(line) + 9 * 22),
    ]
    assert scan(spark, []) == []


def test_reserved_rights_and_the_closest_license_are_reported(spark):
    later = op.TEMPLATES["GPL-3.0-or-later"].replace("version 3", "version 2")
    texts = ["(c) A. Author. All rights reserved.", later, op.TEMPLATES["BSD-3-Clause text"],
             op.TEMPLATES["BSD-2-Clause text"], op.TEMPLATES["GPL-3.0 text"], "Licensed under CC BY-SA 4.0."]
    assert [(d, name) for d, name, *_ in scan(spark, texts)] == [
        (0, "All rights reserved"), (1, "GPL-2.0-or-later"), (2, "BSD-3-Clause text"),
        (3, "BSD-2-Clause text"), (4, "GPL-3.0 text"), (5, "CC-BY-SA-4.0 notice"),
    ]


def test_long_gaps_and_insertions_do_not_hide_a_license(spark):
    words = op.TEMPLATES["MIT"].split()
    gap = " ".join(words[:40] + words[52:])
    added = " ".join(words[:40] + ["extra"] * 12 + words[40:])
    found = scan(spark, [gap, added])
    assert [(d, name) for d, name, *_ in found] == [(0, "MIT"), (1, "MIT")]
    assert found[1][2] == 1.0


def test_other_licenses_and_versions_are_not_taken_for_known_ones(spark):
    texts = [
        "Released under the Apache License.",
        "Released under the BSD License",
        "Licensed under CC BY-NC 2.0.",
        "Licensed under the BSD 4-Clause License.",
        "This work is licensed under the GNU General Public License, version 1.",
        "This work is licensed under a Creative Commons Attribution 2.5 Generic License.",
        op.TEMPLATES["GPL-3.0-or-later"].replace("version 3", "version 1"),
        "Licensed under the MIT License",
        "Licensed under the 3-Clause BSD License",
    ]
    assert [(d, name) for d, name, *_ in scan(spark, texts)] == [
        (7, "MIT notice"), (8, "BSD-3-Clause notice"),
    ]


def test_alignment_matches_a_common_sequence_within_the_band():
    rng = np.random.default_rng(0)
    for _ in range(300):
        template = rng.integers(0, 9, rng.integers(3, 15)).astype(np.uint64)
        words = rng.integers(0, 9, rng.integers(0, 25)).astype(np.uint64)
        low, width = int(rng.integers(-12, 5)), int(rng.integers(1, 14))
        table = np.zeros((len(template) + 1, len(words) + 1), dtype=int)
        for i, x in enumerate(template):
            for j, y in enumerate(words):
                near = j + low <= i < j + low + width
                table[i + 1, j + 1] = (
                    table[i, j] + 1 if x == y and near else max(table[i, j + 1], table[i + 1, j])
                )
        matched, first, end = op.align(template, words, low, width)
        assert matched == table[-1, -1]
        assert end - first >= matched
        assert end == np.argmax(table[-1] == matched)
