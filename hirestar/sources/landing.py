"""Landed NDJSON feeds: parse lines, trim documents, wrap and write them.

The landing zone holds one NDJSON object per source, day and search.  Lines
are parsed once into variants; the documents keep their JSON meaning (nulls,
non-ASCII text, a repeated key keeping its last value) wherever they go.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.functions.json import id_text, is_blank, parse_line, strip_bom
from hirestar.functions.text import slug
from hirestar.functions.time import timestamp_lit

LINE_COLUMNS = ("file_path", "line_no", "source", "ds", "search")


def parse_lines(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Landed lines with ``_v`` (the parsed document) and ``error``.

    One leading byte-order mark is dropped; empty and white-space lines give
    no row; invalid JSON is 'malformed' and a JSON value other than an object
    is 'not_object'.  ``keep`` names extra input columns to carry along."""
    text = strip_bom(F.col("line"))
    lines = feed.select(*LINE_COLUMNS, *keep, text.alias("_text")).where(~is_blank(F.col("_text")))
    v = parse_line(F.col("_text"))
    error = (F.when(v.isNull(), F.lit("malformed"))
             .when(~F.col("_text").rlike(r"^\s*\{"), F.lit("not_object")))
    return lines.select(*LINE_COLUMNS, *keep, v.alias("_v"), error.alias("error"))


def read_ndjson(feed: DataFrame) -> DataFrame:
    """One row per non-blank line: the document as JSON text and its error."""
    return parse_lines(feed).select(*LINE_COLUMNS, F.to_json("_v").alias("doc"), "error")


def feed_objects(feed: DataFrame) -> DataFrame:
    """Lines holding a JSON object, with their staging id text."""
    return (parse_lines(feed).where(F.col("error").isNull())
            .withColumn("vacancy_id", id_text(F.col("_v"))).drop("error"))


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _keep(v: Column, keys) -> Column:
    """An object restricted to ``keys``; any other JSON value unchanged."""
    m = _as_map(v)
    kept = F.map_filter(m, lambda k, _: k.isin(*keys))
    return F.when(m.isNotNull(), F.to_variant_object(kept)).otherwise(v)


def trim_document(v: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Reduce a shape A document to the keys the transform needs.

    Top-level keys outside the allow-list go; inside ``company_object`` (when
    an object) and inside each object of ``locations`` (when an array) only
    their listed keys stay.  Absent keys stay absent, JSON nulls stay, and a
    value of another type passes through."""
    top = F.map_filter(_as_map(v), lambda k, _: k.isin(*rules.shape_a_keep_keys))

    def nested(k: Column, x: Column) -> Column:
        locs = F.try_variant_get(x, "$", "array<variant>")
        trimmed_locs = F.to_variant_object(
            F.transform(locs, lambda e: _keep(e, rules.location_keep_keys)))
        return (F.when(k == "company_object", _keep(x, rules.company_object_keep_keys))
                .when((k == "locations") & locs.isNotNull(), trimmed_locs)
                .otherwise(x))

    return F.when(top.isNotNull(), F.to_variant_object(F.transform_values(top, nested))).otherwise(v)


def trim_fields(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    docs = feed_objects(feed).where(F.col("source") == "theirstack")
    return docs.select("file_path", "line_no", F.to_json(trim_document(F.col("_v"), rules)).alias("doc"))


def wrap_envelope(feed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each extracted document with its source and extraction time."""
    return feed_objects(feed).select(
        "file_path", "line_no", "source", timestamp_lit(as_of).alias("extracted_at"),
        F.to_json("_v").alias("raw_data"))


def scan_landing(feed: DataFrame, source: str | None = None, ds: dt.date | None = None) -> DataFrame:
    """Valid documents of one source and day (all pairs when not given), with lineage."""
    rows = parse_lines(feed).where(F.col("error").isNull())
    if source is not None:
        rows = rows.where(F.col("source") == source)
    if ds is not None:
        rows = rows.where(F.col("ds") == F.lit(ds))
    return rows.select("source", "ds", "file_path", "line_no", "search", F.to_json("_v").alias("doc"))


def landing_file(root: str, source: str, ds: dt.date, search: str) -> str:
    return f"{root.rstrip('/')}/{source_folder(source)}/{ds.isoformat()}/{slug_text(search)}.json"


def source_folder(source: str) -> str:
    """Folder of a source in the landing zone ('hh.ru' lands under 'hh_ru')."""
    return source.replace(".", "_")


def slug_text(title: str) -> str:
    return title.lower().replace(" ", "_")


def landing_rows(docs: DataFrame) -> DataFrame:
    """Documents keyed by the landing partition they belong to.

    ``docs`` has source, ds, search, line_no and a variant ``_v``."""
    # A row without a document becomes a blank line, which readers skip.
    return docs.select(*_file_keys(), "line_no", F.coalesce(
        F.to_json("_v", {"ignoreNullFields": "false"}), F.lit("")).alias("value"))


def write_landing(docs: DataFrame, root: str) -> None:
    """Write UTF-8 NDJSON under ``root/<source>/<ds>/<slug>``, in line order.

    Each (source, ds, search) is one partition folder holding one file;
    dynamic partition overwrite replaces only the partitions being written."""
    rows = landing_rows(docs)
    (rows.repartition("src", "day", "slug")
     .sortWithinPartitions("src", "day", "slug", "line_no")
     .select("src", "day", "slug", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("src", "day", "slug").text(root))


def land(docs: DataFrame, root: str, fetches: DataFrame | None = None) -> None:
    """Write documents to a landing root: their files, and a metadata row for each.

    Only the files of the (source, ds, search) in ``docs`` are replaced; all others
    and their metadata stay.  ``fetches`` lists the searches that were asked for.  An
    hh.ru search that brought nothing leaves an empty file, while a theirstack
    one leaves the file as it was.  ``docs`` are read twice."""
    keys = ["source", "ds", "search"]
    found = docs.select(*keys, "line_no", "_v")
    counts = found.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if fetches is not None:
        silent = fetches.where("source = 'hh.ru'").select(*keys).distinct().join(counts, keys, "left_anti")
        found = found.unionByName(silent, allowMissingColumns=True)
        counts = counts.unionByName(silent.withColumn("count", F.lit(0)))
    write_landing(found, f"{root}/files")
    by = ["src", "day", "slug"]
    (counts.select(*keys, "count", *_file_keys()).repartition(*by)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by)
     .parquet(f"{root}/metadata"))


def landed(spark: SparkSession, root: str) -> DataFrame:
    """Every document of a landing root with its file's source, ds, search and slug."""
    schema = "source string, ds date, search string, count long, src string, day string, slug string"
    files = spark.read.schema(schema).parquet(f"{root}/metadata")
    return read_landing(spark, f"{root}/files").join(files, ["src", "day", "slug"]).select(
        "source", "ds", "search", "slug", F.col("value").alias("document"))


def _file_keys() -> list[Column]:
    """The folders of the file that a document belongs to."""
    return [F.translate("source", ".", "_").alias("src"), F.col("ds").cast("string").alias("day"),
            slug(F.col("search")).alias("slug")]


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """Documents of landed NDJSON files, with the partition values and file path."""
    return (spark.read.text(root).where("value != ''").select(
        "value", "src", F.col("day").cast("string").alias("day"), "slug",
        F.col("_metadata.file_path").alias("path")))
