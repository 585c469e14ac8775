"""Token ids of whole texts, encoding every distinct piece once per task.

A tokenizer whose splitting rule drops white space, or always starts a token at
it, gives a text the ids of its pieces one after the other.  Natural text
repeats its pieces constantly, so most of a text is looked up, not encoded.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

from pyspark.sql import SparkSession

CACHED_PIECES = 1_000_000
LONGEST_CACHED = 48


def vocabulary_file(spark: SparkSession, path: str):
    """The vocabulary as a broadcast, so that executors need no file of it."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Ids, as little-endian 32-bit bytes, under a tokenizer that drops white space."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._encode = Tokenizer.from_str(vocabulary).encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece, add_special_tokens=False).ids
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < CACHED_PIECES and len(piece) <= LONGEST_CACHED:
            self[piece] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this worker process, kept with its known pieces from task to task."""
    return WordEncoder(vocabulary)
