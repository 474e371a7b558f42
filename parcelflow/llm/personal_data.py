"""Find e-mail addresses, IP addresses, card and phone numbers in texts.

Fixed patterns find what is written in the usual way. A linear-chain
conditional random field (CRF) over the shapes of words adds what they miss,
such as spelled-out addresses and phone numbers without a plus sign. It is
trained from a small labelled table where the job starts. Spans lie inside runs
of words that hold a digit or an at-sign or spell an address out; all other
words are outside by rule, so each run is decoded by itself and runs of a batch
go through the Viterbi algorithm together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: The parts of an e-mail address before and from the @.
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]++")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")

#: Made-up examples: the kind of each marked span, outside words unmarked.
LABELLED = (
    "write to [email jane at example dot com] today",
    "contact [email j.smith (at) mail (dot) example (dot) org] or call",
    "mail: [email info [at] example [dot] net] thanks",
    "ask [email bob_7 at post dot example dot com] about it",
    "reach me under [email anna.k@example.org] or later",
    "call [phone (212) 555-0143] after five",
    "tel [phone 212-555-0187] ext 4",
    "phone: [phone 0212 555 01 99] weekdays",
    "mobile [phone 0049 30 5550 1234] only",
    "fax [phone 030/5550-177] office",
    "his number is [phone 212.555.0110] he said",
    "call me at [phone 555-0143-22] or write",
    "card [card 4111.1111.1111.1111] expires 12/27",
    "visa [card 4111_1111_1111_1111] was charged",
    "paid with [card 5500/0000/0000/0004] in 2021",
    "server [ip 192.0.2.17] port 80 is down",
    "from [ip 198.51.100.4] to [ip 203.0.113.9] at 10:45",
    "on 2021-04-17 we sold 120 units for 3,500.00 dollars",
    "version 4.0.1 came out in 2019 with 12 changes",
    "see page 12, section 3.4.5, and table 7",
    "order 1234567 of 12/05/2020 has 3 items at 9.99 each",
    "from 10:30 to 11:45 in room 204",
    "the score was 3-2 after 90 minutes and 4-4 in 1998",
    "isbn 978-3-16-148410-0 costs 25 euros",
    "key AKIAX2K4 and token 9f86d081884c7d65 were found",
    "about 1.5 million people in 2020-2021 or 45 percent",
    "meet at noon at the station dot",
)

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_AT, _DOT = r"(?:at|\(at\)|\[at\])", r"(?:dot|\(dot\)|\[dot\])"
_GAP = r"[\x20\t]+"
#: Words that a span may hold: those with a digit or an at-sign, and the words
#: of a spelled-out address. Brackets and connected words may stand between.
_RUN = re.compile(
    rf"(?<!\S)(?:[(<\"']?[\w.+-]++{_GAP}{_AT}{_GAP}[\w-]+(?:{_GAP}{_DOT}{_GAP}[\w-]+)+"
    rf"|[^\s0-9@]*+[0-9@]\S*+(?:{_GAP}[^\s0-9@]*+[0-9@]\S*+)*)",
    re.IGNORECASE,
)
_STATES = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
_BUCKETS = 1 << 12


def shape(word: str) -> str:
    """``+1-555a`` becomes ``+9-999a``; runs of over four characters are cut."""
    word = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]", "a", word))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1", word)


def features(words: list[str], before: str) -> np.ndarray:
    """Feature numbers of each word: its shape, its neighbours' and its text.

    ``before`` is the word in front of the first one.
    """
    shapes = ["^", *map(shape, words), "$"]
    rows = []
    for i, word in enumerate(words, 1):
        last = (words[i - 2] if i > 1 else before).lower().strip(":.,")
        names = (
            f"s{shapes[i]}", f"p{shapes[i - 1]}|{shapes[i]}", f"n{shapes[i]}|{shapes[i + 1]}",
            f"w{word.lower() if word.lower().strip('()[]') in ('at', 'dot') else ''}",
            f"b{last if last.isalpha() else ''}", f"d{sum(c.isdigit() for c in word)}",
        )
        rows.append([int.from_bytes(hashlib.md5(x.encode()).digest()[:4], "little") % _BUCKETS
                     for x in names])
    return np.array(rows)


def _allowed() -> np.ndarray:
    """Which state may follow which: inside a kind only after that kind."""
    follows = np.zeros((len(_STATES), len(_STATES)))
    for i, a in enumerate(_STATES):
        for j, b in enumerate(_STATES):
            if b[0] == "I" and a[2:] != b[2:]:
                follows[i, j] = -1e4
    return follows


@dataclass(frozen=True)
class ShapeTagger:
    """A trained CRF: scores of features and of steps from state to state."""

    emit: np.ndarray
    step: np.ndarray

    def decode(self, runs: list[np.ndarray]) -> list[list[int]]:
        """The best states of each run, from ``features`` of its words."""
        found: list[list[int]] = [[]] * len(runs)
        by_length: dict[int, list[int]] = {}
        for i, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(i)
        for length, members in by_length.items():
            scores = self.emit[np.stack([runs[i] for i in members])].sum(axis=2)
            best = scores[:, 0] + self.step[0]
            back = []
            for k in range(1, length):
                ways = best[:, :, None] + self.step
                back.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[:, k]
            path = [best.argmax(axis=1)]
            for origin in reversed(back):
                path.append(origin[np.arange(len(members)), path[-1]])
            for i, states in zip(members, np.stack(path[::-1], axis=1).tolist(), strict=True):
                found[i] = states
        return found


def labelled_words(example: str) -> tuple[list[str], list[int]]:
    """Words and states of a text in which spans are marked ``[kind ...]``."""
    words, states, kind = [], [], None
    for word in example.split():
        if word[1:] in KINDS and word[0] == "[":
            kind, part = word[1:], "B"
            continue
        ends = kind is not None and word.endswith("]") and word not in ("[at]", "[dot]")
        words.append(word[:-1] if ends else word)
        states.append(_STATES.index(f"{part}-{kind}") if kind else 0)
        part, kind = "I", None if ends else kind
    return words, states


def train(examples: tuple[str, ...] = LABELLED, passes: int = 30, rate: float = 0.2) -> ShapeTagger:
    """Fit the field to the examples by gradient ascent on their likelihood."""
    n = len(_STATES)
    emit, learned, allowed = np.zeros((_BUCKETS, n)), np.zeros((n, n)), _allowed()
    data = [(features(w, ""), s) for w, s in map(labelled_words, examples)]
    for _ in range(passes):
        for places, states in data:
            step, scores = learned + allowed, emit[places].sum(axis=1)
            forward, backward = [scores[0] + step[0]], [np.zeros(n)]
            for row in scores[1:]:
                forward.append(row + np.logaddexp.reduce(forward[-1][:, None] + step, axis=0))
            for row in scores[:0:-1]:
                backward.insert(0, np.logaddexp.reduce(step + row + backward[0], axis=1))
            total = np.logaddexp.reduce(forward[-1])
            chance = np.exp(np.array(forward) + backward - total)
            push = np.eye(n)[states] - chance
            for k in range(1, len(states)):
                both = forward[k - 1][:, None] + step + scores[k] + backward[k] - total
                learned -= rate * np.exp(both)
                learned[states[k - 1], states[k]] += rate
            np.add.at(emit, places, rate * push[:, None, :])
            emit *= 0.9995
    return ShapeTagger(emit, learned + allowed)


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def is_plausible(kind: str, text: str) -> bool:
    """What a match must fulfil besides its form."""
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        parts = [p.lstrip("0") for p in parts]  # a part may be longer than int() reads
        return len(parts) == 4 and all(len(p) < 4 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        digits = _digits(text)
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 9 <= len(_digits(text)) <= 15
    return True


def email_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """E-mail addresses from left to right, each character looked at once.

    An address takes the whole run of characters before its ``@``, so a run that
    no ``@`` follows is passed over at once.
    """
    at = 0
    while run := _MAILBOX.search(text, at):
        at = run.end()
        if domain := _DOMAIN.match(text, at):
            at = domain.end()
            yield run.start(), at, "email"


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the patterns' matches, by start and then kind."""
    found = list(email_spans(text)) + [
        (m.start(), m.end(), kind)
        for kind, pattern in PATTERNS.items()
        for m in pattern.finditer(text)
        if is_plausible(kind, m[0])
    ]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def tagged_spans(texts: list[str], tagger: ShapeTagger) -> list[list[tuple[int, int, str]]]:
    """Spans that the field finds in each text, without punctuation around them."""
    runs, origins = [], []
    for i, text in enumerate(texts):
        for run in _RUN.finditer(text):
            words = list(_WORD.finditer(text, run.start(), run.end()))
            before = text[max(run.start() - 40, 0) : run.start()].split()[-1:] or [""]
            runs.append(features([w[0] for w in words], before[0]))
            origins.append((i, words))
    found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for (i, words), states in zip(origins, tagger.decode(runs), strict=True):
        k = 0
        while k < len(words):
            first, k = k, k + 1
            if not states[first]:
                continue
            kind = _STATES[states[first]][2:]
            while k < len(words) and _STATES[states[k]] == f"I-{kind}":
                k += 1
            start, end = words[first].start(), words[k - 1].end()
            while end > start and not texts[i][end - 1].isalnum():
                end -= 1
            while start < end and not (texts[i][start].isalnum() or texts[i][start] in "(+"):
                start += 1
            span = texts[i][start:end]
            if is_plausible(kind, span) and (kind != "email" or re.search(r"(?i)@|\bat\b", span)):
                found[i].append((start, end, kind))
    return found


def find(docs: DataFrame, tagger: ShapeTagger | None = None) -> DataFrame:
    """The personal data in each whole text, one row per row of ``docs``.

    ``base`` and ``added`` are arrays of (start, end, kind) in code points, end
    exclusive: matches of the fixed patterns, and what the tagger adds where it
    touches none of them. A null or empty text has none. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    tagger = tagger or train()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def rows(spans: list[list[tuple[int, int, str]]]) -> pa.Array:
        return pa.array(
            [[{"start": a, "end": b, "kind": kind} for a, b, kind in x] for x in spans], pa.list_(span)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            base = [pattern_spans(text) for text in texts]
            added = [
                [(a, b, kind) for a, b, kind in more if all(b <= s or e <= a for s, e, _ in fixed)]
                for fixed, more in zip(base, tagged_spans(texts, tagger), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), rows(base), rows(added)], names=["doc_id", "base", "added"]
            )

    docs = docs.select("doc_id", "text")
    spans = "array<struct<start: bigint, end: bigint, kind: string>>"
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {key}, base {spans}, added {spans}")
