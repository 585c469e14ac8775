"""Which fields a source's documents carry, week by week, and of which type.

A field is the path to a value at any depth: keys joined by dots, with ``[]`` for the
elements of an array, such as ``key_skills[].name``.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def parsed_object(text: str) -> dict | None:
    """The JSON object that ``text`` holds, a repeated key with its last value, or None."""
    try:
        # Numbers are not needed, only that they are numbers: they may have any length.
        value = json.loads(text, parse_int=len, parse_constant=_no_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def field_types(doc: dict) -> set:
    """The (field, type) pairs of one document."""
    found, open_values = set(), [("", doc)]
    while open_values:
        path, value = open_values.pop()
        inner = (((f"{path}.{k}" if value is not doc else k), v) for k, v in value.items()) if isinstance(value, dict) \
            else ((f"{path}[]", v) for v in value)
        for field, v in inner:
            found.add((field, _TYPES[type(v)]))
            if isinstance(v, (dict, list)):
                open_values.append((field, v))
    return found


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each batch by source, week, field and type; without a field, all of them."""
    for batch in batches:
        counts: Counter = Counter()
        for source, week, text in batch.itertuples(index=False):
            doc = parsed_object(text)
            if doc is not None:
                counts.update((source, week, *pair) for pair in field_types(doc))
                counts[source, week, None, None] += 1
        rows = [(s, w, f if f is None else f.encode("utf-8", "replace").decode(), t, n) for (s, w, f, t), n in counts.items()]
        yield pd.DataFrame(rows, columns=["source", "week", "field", "type", "documents"])


def field_drift(staged: DataFrame) -> DataFrame:
    """How many of a source's documents carry each field, per week and beside the week before.

    A week starts on Monday; the week before is the latest earlier one with documents.
    Fields that are gone since then are listed with 0 documents.  Documents are counted
    where they are read, so only counts are shuffled."""
    docs = staged.where("raw_json is not null").select(
        "source", F.to_date(F.date_trunc("week", "loaded_at")).alias("week"), "raw_json")
    key = ["source", "week", "field", "type"]
    counts = (docs.mapInPandas(_counted, "source string, week date, field string, type string, documents long")
              .groupBy(*key).agg(F.sum("documents").alias("documents")))
    by_week = Window.partitionBy("source").orderBy("week")
    weeks = counts.where("field is null").select(
        "source", "week", F.col("documents").alias("total"), F.lag("documents").over(by_week).alias("total_before"),
        F.lead("week").over(by_week).alias("next"))
    found = counts.where("field is not null").join(weeks.select("source", "week", "next"), ["source", "week"])
    none = F.lit(0).cast("long")
    now = found.select(*key, "documents", none.alias("before"))
    later = found.where("next is not null").select(
        "source", F.col("next").alias("week"), "field", "type", none.alias("documents"), F.col("documents").alias("before"))
    both = now.unionByName(later).groupBy(*key).agg(F.sum("documents").alias("documents"), F.sum("before").alias("before"))
    return both.join(weeks, ["source", "week"]).select(
        *key, "documents", (F.col("documents") / F.col("total")).alias("share"),
        (F.col("before") / F.col("total_before")).alias("share_before"))
