"""The draw towards a target, against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from hirestar.llm import importance
from tests.llm.test_text_operators import docs, prose, stored


def features_by_hand(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return [crc32(f.encode()) % 10_000 for f in [*own, *(f"{a} {b}" for a, b in zip(own, own[1:]))]], len(own)


def drawn_by_hand(texts, target, percent, least_words):
    own = {i: features_by_hand(t) for i, t in texts.items()}
    corpus = Counter(b for found, _ in own.values() for b in found)
    wanted = Counter(b for t in target for b in features_by_hand(t)[0])
    s, t = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))

    rows = {}
    for i, (found, _) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    large = sorted((i for i in rows if own[i][1] >= least_words), key=lambda i: (-rows[i][2], i))
    places = {i: n for n, i in enumerate(large[:percent * len(large) // 100], 1)}
    return {(i, *row, places.get(i)) for i, row in rows.items()}


def test_draw_by_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(importance, "BLOCK", 7)
    rng = random.Random(3)
    odd = [None, "", " \n", "one", "!!!", "a b", "A  B", "é ü 漢字 🙂 x", prose(rng, 5_000)]
    texts = odd + [prose(rng, rng.randint(1, 60)) for _ in range(200)] + ["ÄB c-d A1\0b"]
    target = [prose(rng, 40, ("ba", "do")), None, "", "漢字 x"]
    folder = stored(tmp_path, spark, documents=docs(spark, texts), benchmark=spark.createDataFrame(
        [(str(i), t) for i, t in enumerate(target)], "item_id string, text string"))
    got = {tuple(r) for r in importance.resampling_report(spark, folder).collect()}
    assert got == drawn_by_hand(dict(enumerate(texts)), target, 25, 20)


def test_draw_prefers_texts_like_the_target(spark):
    rng = random.Random(4)
    texts = [prose(rng, 40, ("ba", "do") if i % 5 == 0 else ("tri", "plo")) for i in range(500)]
    target = docs(spark, [prose(rng, 40, ("ba", "do")) for _ in range(20)])
    rows = importance.resampled(docs(spark, texts), target, percent=10)
    assert rows.columns == ["doc_id", "text", "lang", "kept", "row", "n_features", "weight", "score", "rank"]
    found = rows.collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 51))
    assert sum(r.doc_id % 5 == 0 for r in found) > 40


def test_empty_and_repeated_rows(spark):
    assert importance.resampled(docs(spark, []), docs(spark, [])).count() == 0
    rows = [(None, "a b c"), (None, None), (1, "a b"), (1, "a b"), (1, "b")]
    table = spark.createDataFrame([(i, t, 5, 6) for i, t in rows], "doc_id long, text string, rank int, weight int")
    found = importance.resampled(table, table, percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]
