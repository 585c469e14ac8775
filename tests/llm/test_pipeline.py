"""The corpus pipeline from raw documents to packed windows, on texts made up for the test."""

import random

import numpy as np

import corpus_pipeline
from hirestar.llm.tokens import tokenizer_path
from tests.llm.test_text_operators import docs, prose, stored


def test_documents_leave_at_their_stage_and_the_rest_is_packed_whole(spark, tmp_path):
    from tokenizers import Tokenizer
    rng = random.Random(15)
    good = [prose(rng, 80) + "." for _ in range(80)]
    copied, quoted = good[0].split(), prose(rng, 40)
    near = [" ".join([*copied[:40], w, *copied[41:]]) for w in ("one", "two", "three")]
    bad = [" ".join(w + "###" for w in prose(rng, 40).split()) for _ in range(12)]
    texts = [*good, *near, good[1], f"{good[2]} {quoted}", *bad, "漢字 " * 60, None, "", "short"]
    langs = dict.fromkeys(range(len(texts)), "aa") | {texts.index("漢字 " * 60): None}
    folder = stored(tmp_path, spark, documents=docs(spark, texts, langs),
                    benchmark=spark.createDataFrame([("q", quoted)], "item_id string, text string"))
    rows = corpus_pipeline.run(spark, folder).collect()
    # The document with the quotation holds all of good[2], but is too much longer to be its copy.
    assert {r.doc_id for r in rows} == set(range(80))
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for i in (0, 1, 2, 79):
        own = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        assert own == np.array([*library.encode(texts[i], add_special_tokens=False).ids, 1], "<u4").tobytes()


def test_every_stage_takes_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(16)
    table = docs(spark, [prose(rng, 60) for _ in range(60)], dict.fromkeys(range(60), "aa"))
    folder = stored(tmp_path, spark, documents=table,
                    benchmark=spark.createDataFrame([], "item_id string, text string"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, table, folder)
        assert kept.columns == table.columns
        assert kept.count() == 60


def test_an_empty_corpus_gives_no_windows(spark, tmp_path):
    folder = stored(tmp_path, spark, documents=docs(spark, []),
                    benchmark=spark.createDataFrame([], "item_id string, text string"))
    assert corpus_pipeline.run(spark, folder).count() == 0
