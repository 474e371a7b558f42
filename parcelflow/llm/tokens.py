"""Byte-level BPE encoding inside Spark tasks.

A vocabulary is a file of ranks, one ``<base64 bytes> <id>`` per line, and a JSON
file that names the tokens added to it. Both are read once where the job starts
and travel to the tasks with their code, so worker machines need no copy.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the public 50k byte-level vocabularies cut text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary in the file ``path``, read where this is called."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
        }


def read_added_tokens(path: str) -> dict[str, int]:
    """Tokens that stand for a whole string, from the tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class Encoder:
    """Encodes texts by a vocabulary of bytes and added strings.

    An added token is one id wherever its string stands in a text.
    """

    def __init__(self, ranks: dict[bytes | str, int]):
        self.encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN,
            mergeable_ranks={k: v for k, v in ranks.items() if isinstance(k, bytes)},
            special_tokens={k: v for k, v in ranks.items() if isinstance(k, str)},
        )
        #: How many bytes each id stands for.
        self.width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.width[rank] = len(token.encode() if isinstance(token, str) else token)

    def ids(self, text: str | None) -> np.ndarray:
        """The ids of one whole text; none for a null or empty one."""
        return np.array(self.encoding.encode(text or "", allowed_special="all"), dtype="<u4")


def token_counter(ranks: dict[bytes | str, int]) -> Callable[[str], Column]:
    """A function of a text column that gives each text's number of ids."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks)
        for batch in texts:
            yield pd.Series([len(encoder.ids(text)) for text in batch], dtype="int64")

    return count
