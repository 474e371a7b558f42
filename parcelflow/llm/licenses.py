"""Find license texts and notices in documents.

Templates and documents are reduced to words in lower case. Of every few runs of
three words in a template the one with the smallest hash is a fingerprint, so any
shared passage of a few words has one. An inverted index of the templates'
fingerprints picks candidates and the place where they might lie; the longest
common sequence with the words there, within a band around that place, tells how
much of the template is present. The words that name a license and its version
must be there as they stand. Where several templates match one place, the one
that explains most of it counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelflow.llm.textarrays import Words, flat_text, shingle_hashes, slices

#: Words of a fingerprint, and runs of which one at least is a fingerprint. A
#: passage of RUN + WINDOW - 1 words that is in a template is never missed.
RUN, WINDOW = 3, 2
#: Words that may be missing or added in any template; more in long ones.
BAND = 8

_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} General Public License as published by the Free Software Foundation, either version "
    "{} of the License, or (at your option) any later version."
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Notices by which authors reserve their rights or place their work under a
#: public license, the best-known parts of licenses, and their full texts.
TEMPLATES = {
    "All rights reserved": "All rights reserved.",
    "MIT notice": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0": (
        "you may not use this file except in compliance with the License. You may obtain a copy of "
        "the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
        "or agreed to in writing, software distributed under the License is distributed on an \"AS "
        "IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version "
        "3 of the License, or (at your option) any later version."
    ),
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License."
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following disclaimer."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies."
    ),
    "GPL-2.0 notice": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-or-later": _GNU.format("", "2"),
    "LGPL-2.1-or-later": _GNU.format("Lesser", "2.1"),
    "LGPL-3.0-or-later": _GNU.format("Lesser", "3"),
    "AGPL-3.0-or-later": _GNU.format("Affero", "3"),
    "BSD-3-Clause notice": "Licensed under the BSD 3-Clause License.",
    "BSD-2-Clause notice": "Licensed under the BSD 2-Clause License.",
    "CC0-1.0 notice": "Licensed under CC0 1.0 Universal.",
    "Unlicense notice": "This is free and unencumbered software released into the public domain.",
}
for _code, _title in _CREATIVE_COMMONS.items():
    for _version, _scope in (("4.0", "International"), ("3.0", "Unported")):
        TEMPLATES.setdefault(
            f"CC-{_code}-{_version} notice", f"Licensed under CC {_code} {_version}."
        )
        TEMPLATES.setdefault(
            f"CC-{_code}-{_version}",
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License.",
        )
TEMPLATES |= {
    f"{text.name.removesuffix('.txt')} text": text.read_text(encoding="utf-8").strip()
    for text in sorted(files("parcelflow.llm").joinpath("license_texts").iterdir(), key=lambda t: t.name)
}

#: Phrases that name a template's license and version, without which most of its
#: words may belong to another license.
NAMES = {
    "MIT notice": ["MIT"],
    "Apache-2.0 notice": ["Apache", "2.0"],
    "GPL-2.0 notice": ["GNU General Public License", "version 2"],
    "GPL-3.0 notice": ["GNU General Public License", "version 3"],
    "GPL-2.0-or-later": ["GNU General Public License", "version 2"],
    "GPL-3.0-or-later": ["GNU General Public License", "version 3"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License", "version 2.1"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License", "version 3"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License", "version 3"],
    "MPL-2.0": ["Mozilla Public License", "2.0"],
    "BSD-2-Clause notice": ["BSD", "2-Clause"],
    "BSD-3-Clause notice": ["BSD", "3-Clause"],
    "CC0-1.0 notice": ["CC0 1.0"],
}
for _code, _title in _CREATIVE_COMMONS.items():
    for _version in ("4.0", "3.0"):
        NAMES[f"CC-{_code}-{_version} notice"] = [f"CC {_code} {_version}"]
        NAMES[f"CC-{_code}-{_version}"] = [f"Creative Commons {_title} {_version}"]

#: Only letters, digits and bytes beyond ASCII make words here.
_AS_GAP = np.full(256, 32, dtype=np.uint8)
_KEPT = [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]
_AS_GAP[_KEPT] = _KEPT


def plain_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of each text without punctuation, and their hashes."""
    data, offsets = flat_text(column)
    words = Words(_AS_GAP[data], offsets)
    return words, words.hashes()


def fingerprints(runs: np.ndarray) -> np.ndarray:
    """Places of the runs that are the smallest of WINDOW neighbours."""
    if len(runs) <= WINDOW:
        return np.arange(len(runs))
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _common(template: list[int], words: list[int], low: int, width: int) -> tuple[int, int]:
    """Length of the longest common sequence, and the fewest first words that have it.

    Word ``j`` may only stand for the ``width`` template words from ``j + low`` on.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(template):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(template)) - 1
    band = (1 << width) - 1
    open_places, matched, end = full, 0, 0  # a place is closed where the length grows
    for at, word in enumerate(words):
        if word not in places or at + low >= len(template):
            continue
        near = band << at + low if at + low >= 0 else band >> -at - low
        hit = open_places & places[word] & near
        if hit:
            open_places = ((open_places + hit) | (open_places - hit)) & full
            length = len(template) - open_places.bit_count()
            if length > matched:
                matched, end = length, at + 1
    return matched, end


def align(template: np.ndarray, words: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """Matched words, and the first and the end of the words they lie in.

    The band is that of ``_common``.
    """
    expected, given = template.tolist(), words.tolist()
    matched, end = _common(expected, given, low, width)
    mirrored = len(expected) - end - low - width + 1
    _, length = _common(expected[::-1], given[:end][::-1], mirrored, width)
    return matched, end - length, end


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of the phrase follow each other somewhere in ``words``."""
    if len(words) < len(phrase):
        return False
    windows = np.lib.stride_tricks.sliding_window_view(words, len(phrase))
    return bool((windows == phrase).all(axis=1).any())


def best_of_each_place(
    found: list[tuple[int, int, int, int]], sizes: list[int]
) -> list[tuple[int, int, int, int]]:
    """The passages that don't share half their words with one of a better template.

    Better is the template with more matched words, and at equal numbers the one
    that is more complete.
    """
    kept: list[tuple[int, int, int, int]] = []
    for passage in sorted(found, key=lambda x: (-x[1], sizes[x[0]], x)):
        _, _, first, end = passage
        if all(
            2 * (min(end, y) - max(first, x)) < min(end - first, y - x) for _, _, x, y in kept
        ):
            kept.append(passage)
    return sorted(kept, key=lambda x: x[2:])


def scan(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    least_coverage: float = 0.8,
    required: Mapping[str, Sequence[str]] = NAMES,
) -> DataFrame:
    """The best template at each place of each whole text, as often as it is there.

    Columns: ``doc_id``, ``license``, ``coverage`` (share of the template's
    words present in order), ``matched_words``, ``start`` and ``end`` (code
    points of the passage, end exclusive). Passages below ``least_coverage``
    are not reported, nor those without each phrase that ``required`` lists for
    the template. Case, punctuation and line breaks don't matter.

    A null or empty text gives no row. Rows that repeat a ``doc_id`` repeat its
    findings. Templates of fewer than three words are refused. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    names = list(templates)
    words, hashes = plain_words(pa.array([templates[n] for n in names], pa.string()))
    wanted = [hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    if any(len(x) < RUN for x in wanted):
        raise ValueError(f"a template needs at least {RUN} words")
    index: dict[int, list[tuple[int, int]]] = {}
    for number, template in enumerate(wanted):
        runs = shingle_hashes(template, RUN)
        for place in fingerprints(runs).tolist():
            index.setdefault(int(runs[place]), []).append((number, place))
    phrases = [
        [plain_words(pa.array([phrase], pa.string()))[1] for phrase in required.get(name, ())]
        for name in names
    ]
    sizes = [len(x) for x in wanted]
    slack = [max(BAND, int((1 - least_coverage) * n) + 1) for n in sizes]
    known = np.array(sorted(index), dtype=np.uint64)

    def in_index(runs: np.ndarray) -> np.ndarray:
        return known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs

    def passages(text_words: np.ndarray, runs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Template, matched words, first word and end of each passage."""
        marks = np.flatnonzero(in_index(runs))
        ends: dict[int, int] = {}
        tried: set[tuple[int, int, int]] = set()
        for mark in marks.tolist():
            for number, place in index[int(runs[mark])]:
                after, band = ends.get(number, 0), slack[number]
                least = least_coverage * sizes[number]
                if mark < after or len(text_words) - after < least:
                    continue  # inside the passage found last, or no room for another
                # one try for all marks that place the template nearly alike
                shift = (mark - place) // band
                if (number, shift, after) in tried:
                    continue
                tried.add((number, shift, after))
                begin = max((shift - 1) * band, after)
                part = text_words[begin : max((shift + 2) * band + sizes[number], 0)]
                if len(part) < least or np.isin(wanted[number], part).sum() < least:
                    continue
                matched, first, end = align(
                    wanted[number], part, begin - (shift + 2) * band, 3 * band + 1
                )
                if matched >= least and all(_holds(part[first:end], x) for x in phrases[number]):
                    ends[number] = begin + end
                    yield number, matched, begin + first, begin + end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, rows = [], []
            for a, b in slices(batch.column(1)):
                words, hashes = plain_words(batch.column(1).slice(a, b - a))
                runs = shingle_hashes(hashes, RUN)
                hit = np.flatnonzero(in_index(runs))
                for i in np.unique(np.searchsorted(words.first, hit, side="right") - 1).tolist():
                    first, end = words.first[i], words.first[i + 1]
                    own = runs[first : max(end - RUN + 1, first)]
                    for number, matched, x, y in best_of_each_place(
                        list(passages(hashes[first:end], own)), sizes
                    ):
                        begin = words.offsets[i]
                        span = [words.starts[first + x], words.ends[first + y - 1]]
                        text = batch.column(1)[a + i].as_py().encode()
                        start, stop = (len(text[: p - begin].decode()) for p in span)
                        doc.append(a + i)
                        rows.append((names[number], matched / len(wanted[number]), matched, start, stop))
            name, coverage, matched, start, stop = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(doc, pa.int64())),
                    pa.array(name, pa.string()),
                    pa.array(coverage, pa.float64()),
                    pa.array(matched, pa.int64()),
                    pa.array(start, pa.int64()),
                    pa.array(stop, pa.int64()),
                ],
                names=["doc_id", "license", "coverage", "matched_words", "start", "end"],
            )

    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        run,
        f"doc_id {key}, license string, coverage double, matched_words long, start long, end long",
    )
