"""Spelling variants, against every pair of words."""

import random
import re
from collections import Counter

from hirestar.llm import spelling
from hirestar.llm.tables import saved
from tests.llm.test_text_operators import docs


def edit_away(a, b):
    """Exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def variants_by_hand(texts):
    counts = Counter(w for t in texts for w in re.findall(
        "[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if edit_away(w, v)] for w in counts}
    forms = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(near[w]), counts.get(forms[w])))
    return out


def test_variants_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rng = random.Random(5)
    letters = "abcdeéß×"
    words = Counter()
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randint(5, 9)))
        n = rng.randint(100, 700)
        for _ in range(rng.randint(1, 8)):
            words[word] += n
            at, n = rng.randrange(len(word)), max(n // rng.randint(1, 9), 4)
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:],
                               word[:at] + rng.choice(letters) + word[at + 1:]])
    text = [w.upper() if rng.random() < 0.1 and w.isascii() else w for w in words.elements()]
    rng.shuffle(text)
    texts = [None, "", "aaaaaa " * 6, "aaaaaaa-" * 40, *(" ".join(text[i::50]) for i in range(50))]
    want = variants_by_hand(texts)
    assert any(w != f and f != r for w, f, r, *_ in want if f)
    assert {tuple(r) for r in spelling.spelling_variants(docs(spark, texts)).collect()} == want


def test_no_words(spark):
    assert spelling.spelling_variants(docs(spark, [])).count() == 0
    assert spelling.spelling_variants(docs(spark, [None, "short words only"])).count() == 0


def test_keys_of_a_small_vocabulary_are_not_broadcast(spark, capsys):
    words = saved(spark.createDataFrame([("letter", 9), ("better", 50)], "word string, n long"), "words")
    pairs = spelling.near_pairs(words)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [tuple(r) for r in pairs.collect()] == [("better", 50, "letter", 9)]
