"""Identify the language of texts from averaged subword embeddings.

A text is the average of the embeddings of its letter runs' pieces of two to
four bytes, hashed into buckets, and a linear softmax turns that average into
language probabilities. Embeddings and softmax are trained together by
stochastic gradient descent. As both are linear, they fold into one table of
buckets by languages, and scoring a text is a sum of table rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.textarrays import flat_text, frugal, slices

BUCKETS = 1 << 15
PIECE_LENGTHS = (2, 3, 4)
UNKNOWN = "und"

#: Bytes of words: letters in lower case and all of UTF-8 beyond ASCII. Others
#: count as one kind of gap, so digits, symbols and markup say nothing.
_FOLDED = np.full(256, 32, dtype=np.uint32)
_FOLDED[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)

_WORD_CHARACTER = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a letter of any script is in ``text``; numerals such as a half aren't."""
    return any(m[0].isalpha() for m in _WORD_CHARACTER.finditer(text))


def buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of each piece of one text, gaps between words left out."""
    folded = _FOLDED[data]
    found = []
    for length in PIECE_LENGTHS:
        n = len(folded) - length + 1
        if n <= 0:
            break
        piece = np.full(n, length, dtype=np.uint32)
        for k in range(length):
            piece = piece * np.uint32(0x01000193) ^ folded[k : k + n]
        # a piece may touch a gap at one end, which marks a word's start or end
        inside = (folded[:n] != 32) | (folded[length - 1 :] != 32)
        mixed = (piece ^ (piece >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        found.append((mixed >> np.uint32(17))[inside])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """What ``train`` learned; ``table`` has one row of scores per bucket."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    #: Divides the scores so that probabilities match how often they are right.
    temperature: float
    #: Documents whose best probability is lower are rejected.
    threshold: float

    def scores(self, data: np.ndarray) -> np.ndarray:
        """The probability of each language for one text."""
        found = buckets(data)
        total = self.table[found].sum(axis=0) / max(len(found), 1) + self.bias
        return _softmax(total / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def training_rows(labelled: DataFrame, max_documents: int) -> list:
    """Language and bucket counts of a bounded sample of labelled documents.

    The sample holds ``max_documents`` rows at most, dealt evenly over the
    languages; a rare language gives all it has. Rows are picked by a hash of
    their text, so a retried task picks the same ones. What reaches the driver
    is at most BUCKETS counts per row, however long a text is.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    each = max(max_documents // len(sizes), 1)
    share = F.coalesce(
        *[F.when(F.col("lang") == lang, F.lit(each / n)) for lang, n in sorted(sizes.items())]
    )
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                data, _ = flat_text(batch.column(1).slice(i, 1))
                places, counts = np.unique(buckets(data), return_counts=True)
                rows.append((places.astype("<u2").tobytes(), counts.astype("<i4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.binary()) for x in zip(*rows, strict=True))]
                if rows else [batch.column(0), pa.array([], pa.binary()), pa.array([], pa.binary())],
                names=["lang", "places", "counts"],
            )

    sample = labelled.where(picked).mapInArrow(count, "lang string, places binary, counts binary")
    return sample.limit(max_documents).collect()


def _weights(counts: np.ndarray) -> np.ndarray:
    weights = counts.astype(np.float32)
    return weights / max(weights.sum(), 1)


def train(
    labelled: DataFrame,
    max_documents: int = 4000,
    dimensions: int = 8,
    passes: int = 4,
    rejected_share: float = 0.001,
    seed: int = 7,
) -> LanguageModel | None:
    """Fit a model on columns ``lang`` and ``text``; None without labelled rows.

    At most ``max_documents`` rows are used. Every fifth of them is kept from
    the fit and sets the temperature and the rejection threshold: the latter
    lies where ``rejected_share`` of the correctly labelled documents would go,
    and never above an even chance.
    """
    rows = training_rows(labelled, max_documents)
    if not rows:
        return None
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({r.lang for r in rows}))
    examples = []
    for r in sorted(rows, key=lambda r: (r.places, r.counts, r.lang)):
        # views of the rows' own bytes: all examples are in the driver's memory at once
        places, counts = np.frombuffer(r.places, dtype="<u2"), np.frombuffer(r.counts, dtype="<i4")
        examples.append((places, counts, languages.index(r.lang)))
    rng.shuffle(examples)
    kept_back, fitted = examples[::5], [x for i, x in enumerate(examples) if i % 5]

    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps = passes * len(fitted)
    for step in range(steps):
        places, counts, label = fitted[step % len(fitted)]
        weights = _weights(counts)
        rate = 2.0 * (1 - step / steps)
        average = weights @ embeddings[places]
        error = _softmax(average @ softmax + bias)
        error[label] -= 1
        back = softmax @ error
        softmax -= rate * np.outer(average, error)
        bias -= 0.1 * rate * error
        # a piece moves by its weight, scaled up as each is a small part of a text
        embeddings[places] -= (rate * 50) * np.outer(weights, back)
    table = embeddings @ softmax

    raw = np.array([_weights(c) @ table[p] + bias for p, c, _ in kept_back])
    labels = np.array([label for *_, label in kept_back])
    rows_at = np.arange(len(labels))
    temperature = min(
        np.geomspace(0.1, 10, 41),
        key=lambda t: -np.log(_softmax(raw / t)[rows_at, labels] + 1e-9).mean(),
    )
    chances = _softmax(raw / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == labels]
    threshold = min(0.5, float(np.quantile(right, rejected_share))) if len(right) else 0.0
    return LanguageModel(languages, table, bias, float(temperature), threshold)


def _verdicts(column: pa.Array, model: LanguageModel | None) -> tuple[list, list, list]:
    """Language, score and acceptance of each text of ``column``."""
    languages, scores, accepted = [], [], []
    for a, b in slices(column):
        part = column.slice(a, b - a)
        data, offsets = flat_text(part)
        for i, text in enumerate(part):
            if model is None or not has_letter(text.as_py() or ""):
                languages.append(UNKNOWN)
                scores.append(0.0)
                accepted.append(False)
                continue
            chances = model.scores(data[offsets[i] : offsets[i + 1]])
            best = int(chances.argmax())
            languages.append(model.languages[best])
            scores.append(min(float(chances[best]), 1.0))
            accepted.append(scores[-1] >= model.threshold)
    return languages, scores, accepted


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score, accepted``.

    ``score`` is the calibrated probability of ``lang_pred``. A text that is
    null or has no letter is ``und`` with score 0 and not accepted, and so is
    every text if there is no model. Other texts always get a language;
    ``accepted`` says whether the model stands by it. One row per row of
    ``docs``; columns other than ``doc_id`` and ``text`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, accepted = _verdicts(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(frugal(score), f"doc_id {key}, lang_pred string, score double, accepted boolean")


def keep_accepted(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs``, with all columns, whose language the model accepts."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_verdicts(batch.column(at), model)[2], pa.bool_()))

    return docs.mapInArrow(frugal(keep), docs.schema)
