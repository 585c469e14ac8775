"""Token counts of a byte-level BPE vocabulary from a deterministic transducer.

Pair merging has a left-to-right form: the last token of every prefix of a word
is the one token ending there that merging would leave standing next to the last
token of what precedes it.  So a machine can read a word byte by byte.  Its state
holds, for every position where a token may still be open, how far that token
has come in the vocabulary's trie and which token stands before it; every
transition is marked with how many tokens it adds.  Transitions are compiled when
they are first taken and kept.

A text is cut where white space follows something else.  The machine is always in
its start state there, so the state map of such a chunk is constant and composing
the maps of a text comes down to adding their counts; chunks seen before are
looked up.

Nulls and odd rows: a null text counts as empty and has no tokens.  Special tokens
inside a text are one token each.  Repeated rows get equal counts and an empty
table an empty result; texts of any length are counted whole.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.llm.tables import documents
from hirestar.llm.tokens import tokenizer_path, vocabulary_file

LIMIT = 1024
CACHED_CHUNKS = 700_000
LONGEST_CACHED = 48
CACHED_TRANSITIONS = 1_000_000

#: How byte-level BPE splits a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A chunk: blanks and line ends, then anything else up to the next of these.
CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: White space that doesn't always begin a chunk of its own.
OTHER_SPACE = re.compile(r"[^\S \n]")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: str):
        described = json.loads(vocabulary)
        letters = byte_letters()
        tokens = {bytes(letters[c] for c in k): i for k, i in described["model"]["vocab"].items()
                  if all(c in letters for c in k)}
        special = [t["content"] for t in described["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        for s in special:
            tokens.pop(s.encode(), None)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self._rank = {tuple(bytes(letters[c] for c in side) for side in m): i for i, m in enumerate(pairs)}
        self._next: dict[tuple[int, int], int] = {}
        self._token: dict[int, bytes] = {}
        for token in tokens:
            node = 0
            for b in token:
                node = self._next.setdefault((node, b), len(self._next) + 1)
            self._token[node] = token
        self._adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._moves: dict[int, tuple[int, int]] = {}
        self._number(((0, None, 0),))
        self._chunks: dict[str, int] = {}

    def merged(self, word: bytes) -> list[bytes]:
        """Pair merging as defined: the lowest-ranked pair first."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self._rank.get((a, b), len(self._rank)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, before: bytes | None, token: bytes) -> bool:
        """Whether merging leaves ``token`` whole right after ``before``."""
        if before is None:
            return True
        key = (before, token)
        found = self._adjacent.get(key)
        if found is None:
            found = self._adjacent[key] = self.merged(before + token) == [before, token]
        return found

    def _number(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte`` and the tokens it adds.

        A state's entries are open positions, earliest first: trie node, token
        before it, and the tokens up to there less those up to here.
        """
        reached = [(node, before, count) for at, before, count in self._states[state]
                   if (node := self._next.get((at, byte))) is not None]
        last, added = next((self._token[node], count + 1) for node, before, count in reached
                           if node in self._token and self._stands(before, self._token[node]))
        return self._number((*((n, b, c - added) for n, b, c in reached), (0, last, 0))), added

    def _forget(self) -> None:
        start = self._states[0]
        self._moves.clear()
        self._numbers.clear()
        self._states.clear()
        self._number(start)

    def word(self, word: bytes) -> int:
        if len(self._moves) >= CACHED_TRANSITIONS:
            self._forget()
        state, total = 0, 0
        moves = self._moves
        for byte in word:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._compile(state, byte)
            state, added = move
            total += added
        return total

    def _text(self, text: str) -> int:
        return sum(self.word(w.encode()) for w in WORDS.findall(text))

    def _chunk(self, chunk: str) -> int:
        n = self._text(chunk)
        if len(chunk) <= LONGEST_CACHED and len(self._chunks) < CACHED_CHUNKS:
            self._chunks[chunk] = n
        return n

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        if len(parts) > 1:
            return len(parts) - 1 + sum(map(self.count, parts))
        if OTHER_SPACE.search(text):
            return self._text(text)
        known = self._chunks
        return sum(known[c] if c in known else self._chunk(c) for c in CHUNKS.findall(text))


@lru_cache(maxsize=1)
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of this worker process, kept with what it has compiled."""
    return TokenCounter(vocabulary)


def counted(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column under the vocabulary file ``tokenizer``."""
    shared = vocabulary_file(spark, tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = token_counter(shared.value)
        return pa.array([counter.count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return count.asNondeterministic()(text)


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: bytes, tokens, and whether it exceeds the limit."""
    docs = documents(spark, folder)
    return docs.select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        counted(spark, F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > LIMIT)
