"""Archives and token shards: round trips over small made-up tables."""

import base64
import hashlib
import io

import numpy as np

from hirestar.llm import token_shards, warc
from hirestar.llm.storage import located
from hirestar.llm.tokens import tokenizer_path
from hirestar.session import new_run_dir


def test_archives_round_trip(spark):
    pages = [(3, "http://a", "<p>x</p>"), (1, "http://b b", "<p>x</p>"), (2, None, None), (4, "u", ""), (4, "u", "é\r\n\r\n"),
             (4, "u", "é\r\n\r\n"), (None, "n", "<p>y</p>"), (5, "WARC/1.1", "WARC/1.1\r\n\r\n" * 9)]
    folder = new_run_dir(spark, "archives")
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder,
                                   file_bytes=600)
    assert manifest.count() > 1
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                 for r in warc.read_archives(manifest).collect())

    def row(page, html, kind="response", to=None):
        own = (html or "").encode()
        return page or 0, len(own), base64.b32encode(hashlib.sha1(own).digest()).decode(), kind, to
    key = [row(1, "<p>x</p>"), row(3, "<p>x</p>", "revisit", 1), row(2, None), row(4, "", "revisit", 2),
           row(4, "é\r\n\r\n"), row(4, "é\r\n\r\n", "revisit", 4), row(None, "<p>y</p>"), row(5, pages[-1][2])]
    assert got == sorted(key)
    again = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                new_run_dir(spark, "archives"), file_bytes=600)
    assert sorted(r.sha1 for r in again.collect()) == sorted(r.sha1 for r in manifest.collect())
    assert warc.read_archives(warc.write_archives(
        spark.createDataFrame([], "page_id long, url string, html string"), new_run_dir(spark, "archives"))).count() == 0


def test_revisits_name_an_existing_response(spark):
    # Page 1 has two payloads, and other pages share the one that sorts last.
    pages = [(1, "u", "a"), (1, "u", "z"), (2, "u", "z"), (3, "u", "z"), (1, "v", "z")]
    manifest = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                   new_run_dir(spark, "archives"))
    found = []
    for row in manifest.collect():
        system, path = located(row.path)
        with system.open_input_stream(path, compression="gzip") as f:
            found += [h for h, _ in warc.records(io.BytesIO(f.read()))]
    names = {h["warc-record-id"]: h for h in found}
    assert len(names) == len(pages)
    revisits = [h for h in found if h["warc-type"] == "revisit"]
    assert len(revisits) == 3
    for h in revisits:
        response = names[h["warc-refers-to"]]
        assert response["warc-type"] == "response"
        assert response["warc-payload-digest"] == h["warc-payload-digest"]


def test_slots_are_a_permutation():
    for n in (1, 2, 3, 17, 1000, 4097):
        own = token_shards.slots(np.arange(n), n, 5)
        assert sorted(own.tolist()) == list(range(n))
    assert (token_shards.slots(np.arange(1000), 1000, 6) != token_shards.slots(np.arange(1000), 1000, 7)).any()


def test_token_shards_round_trip(spark):
    from tokenizers import Tokenizer
    path = tokenizer_path("word_bpe_49k.json")
    texts = [None, "", "a few words", "more of them " * 200, "İİİ " * 50] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    index, manifest = token_shards.write_shards(docs, new_run_dir(spark, "shards"), path, length=32, shard_text_bytes=4000)
    assert manifest.count() > 2
    found = token_shards.read_shards(manifest, 32).collect()
    assert sorted(r.slot for r in found) == list(range(index.count()))
    library = Tokenizer.from_file(path)
    want = sorted(i for t in texts for i in library.encode(t or "", add_special_tokens=False).ids)
    got = [i for r in found for i in np.frombuffer(r.ids, "<u2").tolist()]
    assert sorted(i for i in got if i != token_shards.END_OF_TEXT) == want
    shard = max(manifest.collect(), key=lambda r: r.sequences)
    whole = list(token_shards.read_shard(shard.path, 32))
    assert list(token_shards.read_shard(shard.path, 32, start=5)) == whole[5:]
