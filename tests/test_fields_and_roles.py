"""Drifting fields and search roles.  Documents are made up for the tests."""

import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirestar.operators import drift, roles
from hirestar.plans import posting_jobs
from hirestar.plans.common import inputs
from hirestar.schemas import STAGING
from tests import brute


def walk(value, path, found):
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    if path is not None:
        found.add((path, kind))
    for k, v in value.items() if isinstance(value, dict) else ():
        walk(v, k if path is None else f"{path}.{k}", found)
    for v in value if isinstance(value, list) else ():
        walk(v, f"{path}[]", found)
    return found


def test_fields_of_odd_documents(spark):
    first, later = dt.datetime(2026, 5, 3, 23, 59), dt.datetime(2026, 5, 18)
    texts = [('{"a": 1, "a": "x", "": {"b": [[null], {"c": true}]}}', first), ('{"a": "y"}', first), ("[1]", first), ("{", first),
             ('{"a": NaN}', first), (None, first), ('{"a": ' + "9" * 5000 + ', "\\ud800": 1.5}', later), ('{"a": 1} x', later)]
    staged = spark.createDataFrame([(str(i), "s", t, at) for i, (t, at) in enumerate(texts)], STAGING)
    got = {(r.week.day, r.field, r.type): (r.documents, r.share, r.share_before) for r in drift.field_drift(staged).collect()}
    gone = {("", "object"), (".b", "array"), (".b[]", "array"), (".b[][]", "null"), (".b[]", "object"), (".b[].c", "boolean")}
    assert got == {(27, "a", "string"): (2, 1.0, None), (18, "a", "string"): (0, 0.0, 1.0), (18, "a", "number"): (1, 1.0, 0.0),
                   (18, "?", "number"): (1, 1.0, 0.0), **{(27, *k): (1, 0.5, None) for k in gone}, **{(18, *k): (0, 0.0, 0.5) for k in gone}}
    assert drift.field_drift(staged.limit(0)).count() == 0


def test_drift_over_staging_matches_a_plain_walk(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs, fields = Counter(), defaultdict(Counter)
    for r in inputs(spark, root, "staged_docs").collect():
        doc, day = json.loads(r.raw_json), r.loaded_at.date()
        if isinstance(doc, dict):
            week = r.source, day - dt.timedelta(days=day.weekday())
            docs[week] += 1
            fields[week].update(walk(doc, None, set()))
    want = {}
    for source, week in docs:
        before = max((w for s, w in docs if s == source and w < week), default=None)
        for f in {*fields[source, week], *fields.get((source, before), ())}:
            n = fields[source, week][f]
            want[source, week, *f] = (n, n / docs[source, week], before and fields[source, before][f] / docs[source, before])
    assert {tuple(r)[:4]: tuple(r)[4:] for r in posting_jobs.field_drift(spark, root).collect()} == want


def test_roles_of_held_out_postings_are_learned(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    searches = defaultdict(set)
    for row, doc in brute.feed_objects(root):
        if str(doc.get("id") or "").lstrip("-").isdigit():
            searches[int(doc["id"]), row["source"]].add(row["search"])
    got = {(r.vacancy_id, r.source): r for r in posting_jobs.assign_roles(spark, root).collect()}
    assert len(got) > len(searches) and all(r.role for r in got.values())
    assert {k for k, r in got.items() if r.held_out} == {k for k in searches if k[0] % 5 == 0}
    assert all(got[k].role in own for k, own in searches.items() if not got[k].held_out)
    checked = [k for k in searches if got[k].held_out]
    wrong = sum(got[k].role not in searches[k] for k in checked)
    best = min(sum(role not in searches[k] for k in checked) for role in {s for own in searches.values() for s in own})
    assert len(checked) >= 100 and 2 * wrong <= best


def test_roles_without_a_feed_are_unknown(spark, data_dir):
    staged, feed = (inputs(spark, f"{data_dir}/sf0.001", t) for t in ("staged_docs", "feed_lines"))
    rows = roles.assigned_roles(staged, feed.limit(0), F.lit(True)).collect()
    assert rows and not any(r.held_out or r.role for r in rows)
