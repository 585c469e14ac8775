"""Surrogate-key collisions, strict mode and landing-day checks."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from hirestar.operators.dimensions import assign_keys, surrogate_id
from hirestar.operators.quality import assert_none_rejected, checked_documents
from hirestar.plans import feed_jobs
from tests.fixtures import staged_frame


def test_colliding_ids_are_moved(spark):
    names = spark.createDataFrame([("alpha",), ("beta",), ("gamma",)], "name string")
    hashed = {r.name: r.h for r in names.select("name", surrogate_id(F.col("name"), "company").alias("h")).collect()}
    # A known id equal to alpha's first-choice id forces alpha to move.
    taken = spark.createDataFrame([(hashed["alpha"],), (1,)], "company_id long")
    got = {r.name: r.company_id for r in assign_keys(names, "name", "company_id", taken, "company").collect()}
    assert got["beta"] == hashed["beta"] and got["gamma"] == hashed["gamma"]
    assert got["alpha"] != hashed["alpha"]
    assert len(set(got.values())) == 3 and not set(got.values()) & {hashed["alpha"], 1}
    again = {r.name: r.company_id for r in assign_keys(names.orderBy(F.desc("name")).repartition(3),
                                                         "name", "company_id", taken, "company").collect()}
    assert again == got


def test_same_name_same_id_whatever_the_input(spark):
    one = spark.createDataFrame([("x",), ("y",)], "name string")
    two = spark.createDataFrame([("y",), ("z",), ("x",)], "name string")
    none = spark.createDataFrame([], "company_id long")
    a = {r.name: r.company_id for r in assign_keys(one, "name", "company_id", none, "company").collect()}
    b = {r.name: r.company_id for r in assign_keys(two, "name", "company_id", none, "company").collect()}
    assert a["x"] == b["x"] and a["y"] == b["y"]


def test_strict_mode_fails_on_first_rejected(spark):
    good = checked_documents(staged_frame(spark, [("1", "theirstack", '{"id":1,"job_title":"x"}')]))
    assert_none_rejected(good)
    bad = checked_documents(staged_frame(spark, [("2", "theirstack", '{"id":2}')]))
    with pytest.raises(ValueError, match="no_title"):
        assert_none_rejected(bad)


def test_landing_day_checks(spark, data_dir, caplog):
    root = f"{data_dir}/sf0.01"
    with pytest.raises(FileNotFoundError):
        feed_jobs.scan_landing(spark, root, "hh.ru", dt.date(2020, 1, 1))
    with caplog.at_level(logging.WARNING):
        rows = feed_jobs.scan_landing(spark, root, "theirstack", dt.date(2020, 1, 1))
    assert rows.count() == 0
    assert any("no theirstack landing file" in r.message for r in caplog.records)
    day = feed_jobs.scan_landing(spark, root, "hh.ru", dt.date(2026, 5, 25))
    assert day.count() > 0 and {r.source for r in day.collect()} == {"hh.ru"}
