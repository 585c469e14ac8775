"""Files of one JSON array each, written and read back."""

import json

from pyspark.sql import functions as F

from hirestar.session import new_run_dir
from hirestar.sources.documents import read_json_documents, write_json_documents


def read(spark, path):
    rows = read_json_documents(spark, path).orderBy("file_path", "position").collect()
    return [(r.file_path.rsplit("/", 1)[1], r.position, json.loads(r.doc)) for r in rows]


def test_each_group_is_one_file_however_many_tasks_hold_it(spark):
    docs = spark.range(0, 4000, 1, 8).select(
        (F.col("id") % 3).alias("g"), (F.col("id") / 6).cast("int").alias("n"),
        F.parse_json(F.to_json(F.struct("id", F.repeat(F.lit("é]"), 50).alias("t")))).alias("_v"))
    path = new_run_dir(spark, "groups")
    write_json_documents(docs, ["g"], ["n"], path)
    rows = read_json_documents(spark, path).select("file_path", "position", F.get_json_object("doc", "$.id").cast("int").alias("id")).collect()
    assert len({r.file_path for r in rows}) == 3
    for g in range(3):
        own = sorted((r.position, r.id) for r in rows if f"/g={g}/" in r.file_path)
        assert [p for p, _ in own] == list(range(len(own)))
        assert [i // 6 for _, i in own] == [i // 6 for i in range(g, 4000, 3)]


def test_an_array_may_be_larger_than_one_value_can_be(spark):
    text = "x" * 1_000_000
    docs = spark.range(140).select(F.lit(1).alias("g"), "id", F.parse_json(F.to_json(F.struct("id", F.lit(text).alias("t")))).alias("_v"))
    path = new_run_dir(spark, "large")
    write_json_documents(docs, ["g"], ["id"], path)
    # Blocks smaller than the file, so that several tasks read it.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    try:
        back = read_json_documents(spark, path).select("position", F.get_json_object("doc", "$.id").cast("int").alias("id"), F.length("doc").alias("size"))
        assert sorted(tuple(r)[:2] for r in back.where("size > 1000000").collect()) == [(i, i) for i in range(140)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_other_layouts_are_read_as_one_value(spark, tmp_path):
    texts = {"a": '[1\n,[2]\n,[3]]', "b": '[[1]\n,2]', "c": '[{"a": 1\n,"b": 2}\n,{"a": 3}]', "d": "[]", "e": '{"a":\n[1]}',
             "f": '[\n 1,\n 2\n]', "g": '[1,2]', "h": "", "i": '["]"\n,"],"]', "j": "[[]]"}
    for name, text in texts.items():
        (tmp_path / f"{name}.json").write_text(text)
    want = []
    for name, text in texts.items():
        value = json.loads(text) if text else []
        want += [(f"{name}.json", i, v) for i, v in enumerate(value if isinstance(value, list) else [value])]
    assert read(spark, str(tmp_path)) == want
