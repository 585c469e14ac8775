"""The daily run: stage, build the core, rebuild the marts, publish.

Each step reads what the steps before it committed, so the run can stop
anywhere and be repeated: staging skips known keys, the core is rebuilt into
a new version that is committed only when complete, a mart day is replaced
whole, and publishing overwrites only its own day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirestar import schemas
from hirestar.config import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from hirestar.functions.time import date_lit, timestamp_lit
from hirestar.operators import marts as mart_ops
from hirestar.operators.bridge import keyed_links, name_links, pooled_skills
from hirestar.operators.conform import conform_vacancies
from hirestar.operators.dimensions import city_rows, company_rows, id_by_name, skill_rows
from hirestar.operators.extract import document_fields, parse_staged
from hirestar.operators.joins import keys_present
from hirestar.operators.lifecycle import last_sightings, sightings, still_open
from hirestar.operators.names import merged_names
from hirestar.operators.quality import assert_none_rejected, rejected, with_reasons_stored
from hirestar.operators.skills import job_text, merged_skill, merged_skills, named_skills
from hirestar.operators.staging import (
    FEED_ORDER, KEY, SHEET_ORDER, sheet_candidates, stage_new,
)
from hirestar.plans.parallel import run_all
from hirestar.plans.warehouse import Warehouse
from hirestar.functions.json import id_text
from hirestar.sources.landing import parse_lines, trim_document
from hirestar.sources.workbook import nested_workbooks

MART_NAMES = ("skills_stats", "company_stats", "market_dynamics")


# ---- staging ---------------------------------------------------------------

def ingest_feed(wh: Warehouse, feed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage the landed feed; returns the appended rows.

    Lines are parsed once into a written table of the run.  Rejected lines go
    to quarantine with file, line, digest and reason; a per source, day and search
    report counts lines read, skipped, rejected and staged.  Replaying the
    same files stages nothing, and files of a load that was undone are left out."""
    feed = _without_undone(wh, feed)
    prepared_path = wh.work_path("feed")
    prepare_feed(feed, rules).write.parquet(prepared_path)
    prepared = wh.spark.read.parquet(prepared_path)
    candidates = prepared.where(F.col("error").isNull())
    written = wh.append_staging(stage_new(candidates, wh.staging(), FEED_ORDER, as_of))
    run_all([
        lambda: wh.quarantine("landing", keys=("file_path", "line_no", "digest"), rows=prepared.where(F.col("error").isNotNull()).select(
            "file_path", "line_no", "digest", "source", "ds", "search", F.col("error").alias("reason"),
            timestamp_lit(as_of).alias("as_of"))),
        lambda: _report_feed(wh, feed, prepared, written, as_of),
    ])
    return written


def _without_undone(wh: Warehouse, feed: DataFrame) -> DataFrame:
    for source, ds in wh.undone_loads():
        feed = feed.where(~((F.col("source") == source) & (F.col("ds") == date_lit(ds))))
    return feed


def rollback_load(wh: Warehouse, feed: DataFrame, source: str, ds: dt.date, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Leave staging, core and marts as if ``source`` had landed nothing on ``ds``.

    A posting that the load had staged is replaced by its next landing, staged as of the
    run that read it, or removed.  The files of the load are never staged again.  Returns
    the load's postings with what became of them, also when it was undone before.

    Staging changes in one step and the core in another.  After a stop in between, the
    next build or rollback sees that the core holds batches that are gone and builds it anew."""
    if (source, ds) not in wh.undone_loads():
        own = feed.where(F.col("source") == source)
        lines = _materialize(wh, prepare_feed(_without_undone(wh, own)).where("error is null").select(
            *KEY, *FEED_ORDER, "raw_json"), "landed")
        # The reports of the ingests tell which days each run read.
        runs = wh.reported("ingest_feed", "source string, ds date, as_of timestamp_ntz").where(
            F.col("source") == source).select("ds", F.col("as_of").alias("loaded_at")).distinct()
        batches = wh.appended_batches()
        staged = wh.staging(batches).withColumn("batch", F.element_at(F.split(F.input_file_name(), "/"), -2))
        origins = (staged.select(*KEY, "loaded_at", "batch").join(runs, "loaded_at").join(lines.drop("raw_json"), [*KEY, "ds"])
                   .groupBy(*KEY, "batch").agg(F.min(F.struct(*FEED_ORDER)).alias("line")))
        following = lines.where(F.col("ds") != date_lit(ds)).join(runs, "ds").groupBy(*KEY).agg(
            F.min(F.struct("loaded_at", *FEED_ORDER, "raw_json")).alias("next"))
        undone = _materialize(wh, origins.where(F.col("line.ds") == date_lit(ds)).join(following, KEY, "left").select(
            *KEY, "batch", F.when(F.col("next").isNull(), "removed").otherwise("replaced").alias("action"),
            "next.raw_json", "next.loaded_at"), "undone-load")
        names = {r.batch for r in undone.select("batch").distinct().collect()}
        touched = [b for b in batches if b.rsplit("/", 1)[1] in names]
        kept = wh.staging(touched).join(undone, KEY, "left_anti")
        wh.replace_batches(touched, kept.unionByName(undone.where("action = 'replaced'").select(*kept.columns)),
                           source, ds, undone.inputFiles()[0].rsplit("/", 1)[0])
    build_core(wh, as_of, incremental=True)
    rebuild_marts(wh, as_of)
    return wh.spark.read.parquet(wh.undone_loads()[source, ds]).drop("batch")


def prepare_feed(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every non-blank landed line with its error and digest, or its staging key
    and document (shape A trimmed)."""
    lines = parse_lines(feed, keep=["line"])
    doc = F.when(F.col("source") == "theirstack", trim_document(F.col("_v"), rules)).otherwise(
        F.col("_v"))
    ok = F.col("error").isNull()
    return lines.select(
        "file_path", "line_no", "source", "ds", "search", "error",
        F.when(~ok, F.sha2("line", 256)).alias("digest"),
        F.when(ok, id_text(F.col("_v"))).alias("vacancy_id"),
        F.when(ok, F.to_json(doc)).alias("raw_json"))


def _report_feed(wh: Warehouse, feed: DataFrame, prepared: DataFrame, written: DataFrame,
                 as_of: dt.datetime) -> None:
    keys = ["source", "ds", "search"]
    read = feed.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines_read"))
    kept = prepared.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_nonblank"),
        F.count("error").alias("lines_rejected"))
    origin = prepared.where(F.col("error").isNull()).groupBy("vacancy_id", "source").agg(
        F.min(F.struct(*FEED_ORDER, "search")).alias("_o"))
    staged = (written.select("vacancy_id", "source").join(origin, ["vacancy_id", "source"])
              .groupBy("source", F.col("_o.ds").alias("ds"), F.col("_o.search").alias("search"))
              .agg(F.count(F.lit(1)).alias("lines_staged")))
    report = (read.join(kept, keys, "left").join(staged, keys, "left")
              .select(*keys, "lines_read",
                      (F.col("lines_read") - F.coalesce("_nonblank", F.lit(0))).alias("lines_skipped"),
                      F.coalesce("lines_rejected", F.lit(0)).alias("lines_rejected"),
                      F.coalesce("lines_staged", F.lit(0)).alias("lines_staged"),
                      timestamp_lit(as_of).alias("as_of")))
    wh.report("ingest_feed", report)


def ingest_sheet(wh: Warehouse, sheet: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage spreadsheet rows under ``synthetic_hh``; returns the appended rows."""
    return ingest_workbooks(wh, [sheet], as_of)


def ingest_workbooks(wh: Warehouse, sheets: Sequence[DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stage spreadsheet tables that may differ in their columns, in one run.

    Rejected rows, and all rows of a workbook without a required column, go to
    quarantine and take no key from others."""
    nested = nested_workbooks(sheets)
    wh.quarantine("workbook", keys=("workbook", "row_no", "digest"), rows=nested.where(F.col("error").isNotNull()).select(
        "workbook", "row_no", "digest", F.col("error").alias("reason"), timestamp_lit(as_of).alias("as_of")))
    return wh.append_staging(stage_new(sheet_candidates(nested), wh.staging(), SHEET_ORDER, as_of))


# ---- core ------------------------------------------------------------------

def fact_with_names(core: dict) -> DataFrame:
    """The stored fact with company and city names in place of their ids."""
    companies = core["companies"].select("company_id", F.col("name").alias("company_name"))
    cities = core["cities"].select("city_id", "city_name")
    return (core["vacancies"].join(companies, "company_id", "left")
            .join(cities, "city_id", "left"))


def skill_name_links(core: dict) -> DataFrame:
    return name_links(core["vacancy_skills"], core["skills"])


def build_core(wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
               strict: bool = False, incremental: bool = False) -> int:
    """Conform staging into a new committed version of the core.

    By default all of staging is conformed again.  With ``incremental`` only
    the staging batches no committed version has absorbed are read: their
    documents are checked, dimensions grow by their new names, and the parts of
    the fact and its links that hold their vacancy ids are written anew; all
    others stay as they are.  A new document whose integer key was staged before
    is a repeated key, as in a full build: it is rejected together with the
    earlier one.  Unchanged fact rows keep their audit timestamps.  If the core
    holds batches that have left staging, everything is built anew, dimensions
    included.

    Staging is parsed and checked once into a written table of the run, so
    dimensions, fact and bridge all read typed columns.  Rejected documents are
    committed with the core, with their reasons; ``strict`` fails the run instead."""
    batches, afresh = wh.staging_batches(), False
    done = wh.processed_batches()
    if not done <= set(batches):
        incremental, afresh = False, True
    if incremental:
        batches = [b for b in batches if b not in done]
        if not batches:
            return wh.core_version()
    fields_path = wh.work_path("fields")
    document_fields(parse_staged(wh.staging(batches)), rules).write.parquet(fields_path)
    checked = with_reasons_stored(wh.spark.read.parquet(fields_path), rules)
    parts, kept, repeated = None, None, None
    if incremental and wh.core_version():
        numbers = checked.where(F.col("int_id").isNotNull())
        parts = [r.part for r in numbers.select(wh.fact_part(F.col("int_id")).alias("part")).distinct().collect()]
        facts = wh.stored("vacancies", parts)
        checked = _reject_known_keys(wh, checked, facts)
        new_keys = numbers.select(F.col("int_id").alias("vacancy_id"), "source")
        kept = facts.join(new_keys, ["vacancy_id", "source"], "left_anti")
        repeated = facts.join(new_keys, ["vacancy_id", "source"], "left_semi")
    if strict:
        assert_none_rejected(checked)

    known = ({name: wh.known_before(name) for name in ("companies", "cities", "skills")} if afresh else wh.core())
    companies, cities, skills = run_all([
        lambda: company_rows(checked, known["companies"], as_of),
        lambda: city_rows(checked, known["cities"]),
        lambda: skill_rows(checked, known["skills"]),
    ])

    facts = conform_vacancies(checked, as_of, keep=[F.col("vacancy_id").alias("staged_id"), "skills"])
    links = facts.select("vacancy_id", "skills")
    comp_ids = id_by_name(known["companies"].unionByName(companies), "name", "company_id").withColumnRenamed(
        "name", "company_name")
    city_ids = id_by_name(known["cities"].unionByName(cities), "city_name", "city_id")
    facts = (facts.join(comp_ids, "company_name", "left").join(city_ids, "city_name", "left")
             .select(*schemas.STORED["vacancies"].fieldNames()))
    rejects = rejected(checked).select("vacancy_id", "source", "int_id", "reasons")
    if kept is not None:
        facts, links = kept.unionByName(facts), kept.select("vacancy_id", "skills").unionByName(links)
        rejects = rejects.unionByName(repeated.select(
            F.col("staged_id").alias("vacancy_id"), "source", F.col("vacancy_id").alias("int_id"),
            F.array(F.lit("duplicate_key")).alias("reasons")))
    changed = {"vacancies": facts,
               "vacancy_skills": keyed_links(pooled_skills(links), known["skills"].unionByName(skills))}
    added = {"companies": companies, "cities": cities, "skills": skills}
    if afresh:
        changed |= {name: known[name].unionByName(rows) for name, rows in added.items()}
        added = {}
    (changed if kept is None else added)["rejects"] = rejects.withColumn("as_of", timestamp_lit(as_of))
    return wh.commit_core(changed, added, parts, processed=batches)


def _reject_known_keys(wh: Warehouse, checked: DataFrame, facts: DataFrame) -> DataFrame:
    """Mark new documents whose integer key an earlier batch already staged
    (kept in the fact, or rejected) as repeated keys.

    The earlier keys are probed with the new documents' keys, so they are read
    but not shuffled when the new batches are small."""
    earlier = facts.select(F.col("vacancy_id").alias("int_id"), "source").unionByName(
        wh.rejects().select("int_id", "source"))
    new_keys = checked.where(F.col("int_id").isNotNull()).select("int_id", "source")
    seen = keys_present(earlier, new_keys, ["int_id", "source"]).withColumn("_seen", F.lit(True))
    marked = checked.join(seen, ["int_id", "source"], "left")
    reasons = F.when(F.col("_seen"), F.array_sort(F.array_union(
        "reasons", F.array(F.lit("duplicate_key"))))).otherwise(F.col("reasons"))
    return marked.withColumn("reasons", reasons).drop("_seen").select(*checked.columns)


def expire_postings(wh: Warehouse, feed: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Close postings that are archived or were not seen for more than ``days``,
    and open those that were seen again; marts built afterwards count open ones only.

    Only parts of the fact in which a posting changes its state are written anew.
    Returns every posting's last_seen, archived and is_active."""
    keys = ["vacancy_id", "source"]
    facts = wh.stored("vacancies")
    seen = last_sightings(sightings(wh.staging(), feed))
    states = _materialize(wh, facts.select(*keys, F.col("is_active").alias("_was")).join(seen, keys).withColumn(
        "is_active", still_open(as_of, days)), "states")
    changed = states.where("is_active != _was").select(*keys, F.col("is_active").alias("_now"))
    parts = [r.part for r in changed.select(wh.fact_part(F.col("vacancy_id")).alias("part")).distinct().collect()]
    if parts:
        moved = F.col("_now").isNotNull()
        rows = wh.stored("vacancies", parts).join(changed, keys, "left").withColumns({
            "is_active": F.coalesce("_now", "is_active"),
            "updated_at": F.when(moved, timestamp_lit(as_of)).otherwise(F.col("updated_at"))})
        wh.commit_core({"vacancies": rows}, parts=parts)
    return states.drop("_was")


def merge_companies(wh: Warehouse) -> DataFrame:
    """Leave one company row for all spellings of a name, and point the fact to it.

    Only parts of the fact that hold other spellings are written anew.  Returns
    every name with the one it is merged into and the postings of both."""
    companies, facts = wh.core()["companies"], wh.stored("vacancies")
    counts = facts.where("company_id is not null").groupBy("company_id").agg(F.count("*").alias("postings"))
    named = companies.join(counts, "company_id", "left").groupBy("name").agg(
        F.min("company_id").alias("company_id"), F.coalesce(F.sum("postings"), F.lit(0)).alias("postings"))
    merged = _materialize(wh, merged_names(named), "merged-names")
    kept = merged.where("name = merged_name").select("merged_name", F.col("company_id").alias("_kept"))
    moves = _materialize(wh, companies.select("company_id", "name").join(merged.select("name", "merged_name"), "name")
                         .join(kept, "merged_name").where("company_id != _kept").select("company_id", "_kept"), "moves")
    if not moves.isEmpty():
        parts = [r.part for r in facts.join(moves, "company_id", "left_semi")
                 .select(wh.fact_part(F.col("vacancy_id")).alias("part")).distinct().collect()]
        rows = wh.stored("vacancies", parts).join(moves, "company_id", "left").withColumn(
            "company_id", F.coalesce("_kept", "company_id"))
        wh.commit_core({"companies": companies.join(moves, "company_id", "left_anti"), "vacancies": rows}, parts=parts)
    return merged.select(F.col("name").alias("company_name"), "merged_name", "postings", "merged_postings")


def merge_skills(wh: Warehouse) -> None:
    """Leave one skill row for all spellings of a name, and point every link to it.

    Only parts that hold other spellings are written anew.  Postings that arrive later
    bring their own spellings, until skills are merged again."""
    skills = wh.core()["skills"].withColumn("merged", merged_skill(F.col("skill_name")))
    kept = skills.where("merged != ''").groupBy("merged").agg(F.min("skill_id").alias("kept"))
    moves = _materialize(wh, skills.join(kept, "merged", "left"), "merged-skills")
    changed = moves.where("skill_name != merged or kept is null or skill_id != kept").select("skill_id")
    if changed.isEmpty():
        return
    parts = _parts_of(wh, wh.stored("vacancy_skills").join(changed, "skill_id", "left_semi"))
    names = moves.where("kept is not null").select(F.col("kept").alias("skill_id"), F.col("merged").alias("skill_name")).distinct()
    tables = {"skills": names}
    if parts:
        tables |= _with_skills(wh.stored("vacancies", parts).withColumn("skills", merged_skills("skills")), names)
    wh.commit_core(tables, parts=parts)


def skills_from_text(wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Link the skills that postings name in their title or text but do not list.

    Returns every posting's named skills by merged name, and whether it lists them."""
    keys = ["vacancy_id", "source"]
    facts = wh.stored("vacancies")
    names = wh.core()["skills"].withColumn("merged", merged_skill(F.col("skill_name"))).where("merged != ''")
    texts = parse_staged(wh.staging()).select(F.col("vacancy_id").alias("staged_id"), "source", job_text(F.col("doc")).alias("text"))
    texts = _materialize(wh, texts.join(facts.select("staged_id", *keys), ["staged_id", "source"]).select(*keys, "text"), "job-texts")
    named = named_skills(texts, names.select(F.col("merged").alias("skill_name")), keys)
    listed = facts.select(*keys, F.explode(merged_skills("skills")).alias("skill_name"), F.lit(True).alias("listed"))
    found = _materialize(wh, named.join(listed, [*keys, "skill_name"], "left").withColumn(
        "listed", F.coalesce("listed", F.lit(False))), "named-skills")
    new = found.where("not listed")
    parts = _parts_of(wh, new)
    if parts:
        spelled = names.groupBy("merged").agg(F.min_by("skill_name", "skill_id").alias("name"))
        own = new.join(spelled, F.col("skill_name") == F.col("merged")).groupBy(*keys).agg(F.collect_list("name").alias("_named"))
        rows = wh.stored("vacancies", parts).join(own, keys, "left").withColumns({
            "skills": F.when(F.col("_named").isNull(), F.col("skills")).otherwise(
                F.array_union(F.coalesce("skills", F.array().cast("array<string>")), "_named")),
            "updated_at": F.when(F.col("_named").isNull(), F.col("updated_at")).otherwise(timestamp_lit(as_of))})
        wh.commit_core(_with_skills(rows, wh.core()["skills"]), parts=parts)
    return found


def _with_skills(facts: DataFrame, skills: DataFrame) -> dict:
    """Parts of the fact together with the links that its skills make."""
    return {"vacancies": facts, "vacancy_skills": keyed_links(pooled_skills(facts), skills)}


def _parts_of(wh: Warehouse, rows: DataFrame) -> list:
    """The parts of the fact that hold the vacancy ids of ``rows``."""
    return [r.part for r in rows.select(wh.fact_part(F.col("vacancy_id")).alias("part")).distinct().collect()]


def core_counts(wh: Warehouse) -> DataFrame:
    """Row count of each core table of the committed version, by table name."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows")
              for name, df in wh.core().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("tbl")


# ---- marts and serving -------------------------------------------------------

MART_FACT_COLUMNS = (
    "vacancy_id", "source", "company_name", "city_name", "salary_from_rub", "salary_to_rub",
    "experience_level", "remote_possible", "published_at", "is_active")


def compute_marts(core: dict, as_of: dt.datetime, rules: Rules = DEFAULT_RULES,
                  names=MART_NAMES, wh: Warehouse | None = None) -> dict:
    """The mart rows of ``as_of`` from a committed core.

    With a warehouse, the named fact (and the star-join rows of the skill
    mart) are written once to the run's work folder, so the marts and the
    two passes of the exact median read them instead of redoing the joins."""
    fact = fact_with_names(core).select(*MART_FACT_COLUMNS)
    # The fact is read more than once unless only the company mart is built
    # (the other marts read it twice: aggregates and exact median).
    if wh is not None and tuple(names) != ("company_stats",):
        fact = _materialize(wh, fact, "mart-fact")
    out = {}
    if "skills_stats" in names:
        links = skill_name_links(core)
        if wh is not None:
            links = _materialize(wh, links, "mart-links")
        out["skills_stats"] = mart_ops.skills_stats(fact, links, as_of, rules)
    if "company_stats" in names:
        out["company_stats"] = mart_ops.company_stats(fact, as_of, rules)
    if "market_dynamics" in names:
        out["market_dynamics"] = mart_ops.market_dynamics(fact, as_of, rules)
    return out


def _materialize(wh: Warehouse, df: DataFrame, name: str) -> DataFrame:
    path = wh.work_path(name)
    df.write.parquet(path)
    return wh.spark.read.parquet(path)


def rebuild_marts(wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES,
                  names=MART_NAMES) -> None:
    """Replace the ``as_of`` day of each mart from the committed core."""
    core = wh.core()
    built = compute_marts(core, as_of, rules, names, wh)
    run_all([(lambda n=n, rows=rows: wh.replace_snapshot(n, rows, as_of.date()))
             for n, rows in built.items()])


def mart_counts(wh: Warehouse, day: dt.date, names=MART_NAMES) -> DataFrame:
    frames = [wh.mart(n).where(F.col("stat_date") == F.lit(day))
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("mart"), "rows")
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def serving_projection(mart_rows: DataFrame, mart: str, loaded_at: dt.datetime) -> DataFrame:
    """Mart rows in the serving table's columns: money as double, plus loaded_at.

    Extra columns are dropped and a missing serving column is NULL."""
    cols = []
    present = set(mart_rows.columns)
    for f in schemas.serving_schema(mart).fields:
        if f.name == "loaded_at":
            cols.append(timestamp_lit(loaded_at).alias("loaded_at"))
        elif f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return mart_rows.select(*cols)


def publish_mart(wh: Warehouse, mart: str, day: dt.date, published_at: dt.datetime,
                 scope: str = "day") -> int:
    """Copy one day of a mart to serving; a day with no rows is skipped.

    Returns the number of rows written (0 when skipped)."""
    rows = wh.mart(mart).where(F.col("stat_date") == F.lit(day))
    if rows.isEmpty():
        return 0
    wh.write_serving(mart, serving_projection(rows, mart, published_at), day, scope)
    return wh.serving(mart).where(F.col("stat_date") == F.lit(day)).count()


def publish_marts(wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF, day: dt.date | None = None,
                  names=MART_NAMES) -> DataFrame:
    """Publish ``day`` of every mart; one row per mart with rows written and skipped."""
    day = day or as_of.date()
    rows = []
    for name in names:
        written = publish_mart(wh, name, day, as_of)
        rows.append((name, written, written == 0))
    return wh.spark.createDataFrame(rows, "mart string, rows_written bigint, skipped boolean")


def run_daily(wh: Warehouse, feed: DataFrame, sheet: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage feed and spreadsheet, build the core, rebuild and publish the day.

    Returns row counts per layer and table after the run."""
    day = as_of.date()
    ingest_feed(wh, feed, as_of, rules)
    ingest_sheet(wh, sheet, as_of)
    build_core(wh, as_of, rules, incremental=True)
    rebuild_marts(wh, as_of, rules)
    publish_marts(wh, as_of, day)
    return layer_counts(wh, day)


def layer_counts(wh: Warehouse, day: dt.date) -> DataFrame:
    def one(df: DataFrame, layer: str, tbl: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(tbl).alias("tbl"), "rows")

    frames = [one(wh.staging(), "staging", "staged_docs")]
    frames += [one(df, "core", name) for name, df in wh.core().items()]
    frames += [one(wh.mart(m).where(F.col("stat_date") == F.lit(day)), "mart", m) for m in MART_NAMES]
    frames += [one(wh.serving(m).where(F.col("stat_date") == F.lit(day)), "serving", m)
               for m in MART_NAMES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
