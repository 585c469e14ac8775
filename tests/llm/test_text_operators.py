"""Corpus operators on small tables made up for the tests, against plain Python.

The texts are invented, some deliberately odd or corrupted."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirestar.llm import decontaminate, language, near_duplicates, packing, quality, sharding, toxicity
from hirestar.llm.token_counts import TokenCounter
from hirestar.llm.tokens import WordEncoder, tokenizer_path
from hirestar.llm.words import words

SCHEMA = "doc_id long, text string, lang string, kept string, row int"


def docs(spark, texts, langs=None):
    """A document table with an id twice, a null id, and clashing column names."""
    rows = [(i, t, (langs or {}).get(i), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, syllables=("ba", "do", "ke", "li", "mu", "ra", "so", "te")):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    base = prose(rng, 80)
    return [None, "", " \n", "one", "!!!", base, base, base.upper(), base.replace(" ", "  ", 3), base + " end",
            prose(rng, 20_000), "a b c d e f g\na b c d e f g\n\x0b\n", prose(rng, 9), "é ü 漢字 🙂 <|endoftext|> x"]


def stored(folder, spark, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def measured_by_hand(text):
    text = text or ""
    own, seen = re.findall(r"[^\x20\x09-\x0D]+", text), {}
    for i in range(len(own) - 4):
        seen.setdefault(tuple(own[i:i + 5]), []).append(i)
    repeated = {k for at in seen.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_votes(spark, odd_texts, tmp_path):
    rng = random.Random(1)
    good = [prose(rng, 60) + "." for _ in range(60)]
    bad = [" ".join(w + "###" for w in prose(rng, 40).split()) for _ in range(12)]
    texts = odd_texts + good + bad
    got = {r.doc_id: r for r in quality.quality_report(
        spark, stored(tmp_path, spark, documents=docs(spark, texts))).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured_by_hand(t)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    first = len(odd_texts)
    assert all(got[i].kept for i in range(first, first + 60))
    assert not any(got[i].kept for i in range(first + 60, len(texts)))
    kept = quality.keep_good(docs(spark, texts))
    assert kept.columns == ["doc_id", "text", "lang", "kept", "row"]
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_language_on_held_out_texts(spark, odd_texts):
    rng = random.Random(2)
    kinds = {"aa": ("ba", "do", "ke"), "bb": ("tri", "plo", "nes"), "cc": ("ça", "öl", "né")}
    texts = [prose(rng, 30, kinds[k]) for k in kinds for _ in range(40)]
    langs = {i: k for i, k in enumerate(k for k in kinds for _ in range(40))}
    table = docs(spark, texts, langs)
    model = language.learn(table.where("doc_id % 4 != 0"))
    found = table.select("doc_id", language.identified(spark, model, F.col("text")).alias("f")).collect()
    assert all(r.f.lang == langs[r.doc_id] for r in found)
    odd = docs(spark, odd_texts).select("doc_id", language.identified(spark, model, F.col("text")).alias("f")).collect()
    assert {r.doc_id for r in odd if r.f.lang == "und"} == {0, 1, 2, 4}
    assert language.keep_identified(table).count() == len(texts)
    unlabelled = language.keep_identified(docs(spark, odd_texts)).collect()
    assert sorted(r.doc_id for r in unlabelled) == sorted(set(range(len(odd_texts))) - {0, 1, 2, 4})


def test_copies_do_not_crowd_out_a_language(spark, monkeypatch):
    monkeypatch.setattr(language, "TEXTS_PER_LANGUAGE", 40)
    rng = random.Random(4)
    kinds = {"aa": ("ba", "do", "ke"), "bb": ("tri", "plo", "nes")}
    texts = {k: [prose(rng, 30, own) for _ in range(40)] for k, own in kinds.items()}
    rows = texts["aa"] + texts["bb"] + ["xu xu"] * 4_000
    table = docs(spark, rows, {i: "aa" if i < 40 else "bb" for i in range(len(rows))})
    model = language.learn(table)
    found = table.where("doc_id < 80").select("lang", language.identified(spark, model, F.col("text")).alias("f"))
    assert all(r.f.lang == r.lang and r.f.score > 0.9 for r in found.collect())


def test_a_language_with_one_label_keeps_its_texts(spark):
    rng = random.Random(6)
    common = [prose(rng, 30, ("ba", "do", "ke")) for _ in range(40)]
    rare = [prose(rng, 30, ("tri", "plo", "nes", "vag", "hum", "cif")) for _ in range(40)]
    table = docs(spark, [*common, *rare, "漢字 " * 30], dict.fromkeys(range(40), "aa") | {40: "bb"})
    assert sorted(r.doc_id for r in language.keep_identified(table).collect()) == list(range(80))


def test_benchmark_windows_by_brute_force(spark, odd_texts, tmp_path, monkeypatch):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_BLOCK", 7)
    long = odd_texts[10].split()
    items = [("a", " ".join(long[50:75])), ("b", " ".join(long[60:72]).upper()), ("b", " ".join(long[60:72])),
             ("c", "a b, c!"), (None, "漢字"), ("d", None), ("e", ""), ("f", odd_texts[5])]
    folder = stored(tmp_path, spark, documents=docs(spark, odd_texts),
                    benchmark=spark.createDataFrame(items, "item_id string, text string"))
    windows = {}
    for item, text in items:
        own = words((text or "").encode())
        for i in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(item or "")
    for r in decontaminate.contamination_report(spark, folder).collect():
        own, hit, found = words((odd_texts[r.doc_id] or "").encode()), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(own[i:i + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(own), len(hit), len(found), digest, bool(hit))


def test_near_duplicates_by_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 8)
    monkeypatch.setattr(near_duplicates, "TEXTS", 10)
    rng = random.Random(5)
    texts = [None, "", "short", "Short!"]
    for _ in range(6):
        base = prose(rng, 120).split()
        for _ in range(rng.randint(1, 30)):
            own = list(base)
            for _ in range(rng.randint(0, 7)):
                own[rng.randrange(len(own))] = prose(rng, 1)
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        own = words((t or "").encode())
        sets.append({tuple(own[i:i + 5]) for i in range(max(len(own) - 5, 0) + 1)} if own else set())
    linked = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and sets[a] and sets[b]
              and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9}
    label = list(range(len(sets)))
    for _ in label:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    degree, sizes = Counter(a for a, _ in linked), Counter(label)
    got = near_duplicates.near_duplicate_report(spark, stored(tmp_path, spark, documents=docs(spark, texts))).collect()
    assert {tuple(r) for r in got} == {(i, c, sizes[c], degree[i]) for i, c in enumerate(label)}
    left = near_duplicates.one_of_each(docs(spark, texts))
    assert left.columns == ["doc_id", "text", "lang", "kept", "row"]
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(label) | {0, 1})


def test_early_comparison_drops_fewer_pairs_than_the_bands():
    at, values = near_duplicates.THRESHOLD, near_duplicates.BANDS * near_duplicates.ROWS
    chance = np.array([1.0])  # by number of equal values, of the pairs still compared
    for seen in range(1, values + 1):
        chance = np.append(chance * (1 - at), 0) + np.append(0, chance * at)
        if seen % near_duplicates.STEP == 0:
            chance[:near_duplicates.fewest_matches(seen)] = 0
    assert 1 - chance.sum() < (1 - at**near_duplicates.ROWS) ** near_duplicates.BANDS


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer
    path = tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        own = TokenCounter(f.read())
    library, rng = Tokenizer.from_file(path), random.Random(4)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "12", "é", "漢字", "🙂", "　", "<|endoftext|>",
             "!!!", "\x85", "\r\n", "re", "QU", "́", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_packing_holds_every_token_once(spark, odd_texts):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_texts(docs(spark, odd_texts * 3), path, capacity=256).collect()
    for i, text in enumerate(odd_texts * 3):
        own = sorted((r.start, r.length, r.doc_tokens, bytes(r.ids)) for r in rows if r.doc_id == i)
        want = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(r[3] for r in own) == want
        assert [r[0] for r in own] == list(np.cumsum([0, *(r[1] for r in own)])[:-1])
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in windows.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256


def test_word_encoder_equals_the_library():
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        own = WordEncoder(f.read())
    library, rng = Tokenizer.from_file(path), random.Random(6)
    parts = ["It's", "THE", " ", "\n", "\t", "12", "É", "é", "漢", "İ", "　", "<|endoftext|>", "!?", "\x1c", "a"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert own.encode(text) == np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_sharding_keeps_groups_and_evens_bytes(spark, odd_texts, tmp_path):
    rng = random.Random(8)
    texts = odd_texts[:10] + [prose(rng, rng.randint(1, 300)) for _ in range(400)] + ["same text"] * 50
    rows = sharding.shard_report(spark, stored(tmp_path, spark, documents=docs(spark, texts))).collect()
    shards, where = {}, {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r)
        where.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert len(rows) == len(texts) and set(shards) == set(range(16))
    assert all(len(s) == 1 for s in where.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) <= 0.02 * max(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())


def test_best_fit_places_like_one_group_at_a_time():
    rng = random.Random(9)
    for _ in range(50):
        classes = sorted(Counter(rng.randint(1, 40) for _ in range(60)).items(), reverse=True)
        rooms = []
        for size, n in classes:
            for _ in range(n):
                fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
                at = min(fits)[1] if fits else len(rooms)
                rooms[at:at + 1] = [(rooms[at] if fits else 50) - size]
        placed, shards = sharding.best_fit(classes, 50)
        left = [50] * shards
        for size, shard, n in placed:
            left[shard] -= size * n
        assert sorted(left) == sorted(rooms)


def test_disguised_words_are_restored(spark, tmp_path):
    rng = random.Random(10)
    rude = ["grumbol", "snarfet"]  # invented insults
    texts, labels = [], []
    for i in range(400):
        own = prose(rng, 30).split()
        toxic = i % 4 == 0
        if toxic:
            own[rng.randrange(30)] = rng.choice(rude)
        texts.append(" ".join(own))
        labels.append((i, int(toxic)))
    table, known = docs(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")
    probes = ["grumb0l", "g r u m b o l", "grumboool", "$narfet!", "g.r.u.m.b.o.l", None, "", "badoke ke", "2.0 ###"]
    scores = docs(spark, probes).select("doc_id", toxicity.toxicity(table, table, known, F.col("text")).alias("s"))
    assert [r.s >= 0.5 for r in sorted(scores.collect())] == [True] * 5 + [False] * 4


def test_beginnings_need_support_of_their_own():
    # Invented: "grumbol" is an insult, "grumpa" and the like are plain words.
    counts = {"grumbol": (40, 40), "grumbo*": (40, 40), "grumb*": (41, 40), "grum*": (80, 41), "snar*": (30, 28)}
    assert set(toxicity.telling(counts)) == {"grumbol", "grumbo*", "snar*"}


def test_copies_of_a_toxic_text_teach_only_once(spark):
    rng = random.Random(12)
    copied = prose(rng, 60, ("zu", "xi", "qo")) + " grumbol"
    texts = [copied + f" {prose(rng, 1)}" for _ in range(60)]
    texts += [f"{prose(rng, 30)} grumbol {prose(rng, 5)}" for _ in range(40)] + [prose(rng, 35) for _ in range(400)]
    known = spark.createDataFrame([(i, int(i < 100)) for i in range(500)], "doc_id long, toxic int")
    table = docs(spark, texts)
    evidence = toxicity.learn_evidence(table, known, toxicity.letter_counts(table))
    assert {f for f in evidence if not f.endswith("*")} == {"grumbol"}


def test_a_word_labelled_only_in_disguise_is_known_plainly(spark):
    rng = random.Random(14)
    texts = [prose(rng, 30) + (" g.r.u.m.b.o.l" if i % 4 == 0 else "") for i in range(400)]  # an invented insult
    table = docs(spark, texts)
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    probes = ["you grumbol", "grumb0l", "badoke ke"]
    # The whole table holds the plain word too, so that letters alone can restore it.
    every = table.unionByName(docs(spark, ["grumbol"] * 5))
    scores = docs(spark, probes).select("doc_id", toxicity.toxicity(every, table, known, F.col("text")).alias("s"))
    assert [r.s >= 0.5 for r in sorted(scores.collect())] == [True, True, False]


def test_empty_tables(spark, tmp_path):
    folder = stored(tmp_path, spark, documents=docs(spark, []),
                    benchmark=spark.createDataFrame([], "item_id string, text string"),
                    labels=spark.createDataFrame([], "doc_id long, toxic int"))
    for report in (quality.quality_report, language.language_report, decontaminate.contamination_report,
                   near_duplicates.near_duplicate_report, packing.packing_report, sharding.shard_report,
                   toxicity.toxicity_report):
        assert report(spark, folder).count() == 0
