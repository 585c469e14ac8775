"""Plain-Python versions of the feed searches, for comparison in tests."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq


def _strict(text):
    def no_constants(name):
        raise ValueError(name)
    return json.loads(text, parse_constant=no_constants)


def feed_objects(folder):
    """(row, doc) for every landed line holding a JSON object."""
    out = []
    for row in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist():
        text = row["line"]
        if text.startswith("\ufeff"):
            text = text[1:]
        if not text.strip():
            continue
        try:
            doc = _strict(text)
        except ValueError:
            continue
        if isinstance(doc, dict):
            out.append((row, doc))
    return out


def id_text(doc):
    if "id" not in doc:
        return ""
    v = doc["id"]
    if v is None:
        return "None"
    return v if isinstance(v, str) else json.dumps(v)


def catalogue(folder, source):
    best = {}
    for row, doc in feed_objects(folder):
        if row["source"] != source:
            continue
        key = id_text(doc)
        if source == "theirstack":
            if not re.fullmatch(r"[+-]?[0-9]+", key or ""):
                continue
            key = int(key)
        elif doc.get("id") is None:
            continue
        order = (-row["ds"].toordinal(), row["file_path"], row["line_no"])
        if key not in best or order < best[key][0]:
            best[key] = (order, doc)
    return {k: v[1] for k, v in best.items()}


def date_posted(doc):
    v = doc.get("date_posted")
    if isinstance(v, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            pass
    return None


def posted_day(doc):
    for key in ("date_posted", "published_at"):
        v = doc.get(key)
        if isinstance(v, str) and re.match(r"\d{4}-\d{2}-\d{2}", v):
            try:
                return dt.date.fromisoformat(v[:10])
            except ValueError:
                pass
    return None


SHAPE_A_KEYS = ("id", "job_title", "date_posted", "seniority", "remote", "hybrid",
                "min_annual_salary", "max_annual_salary", "min_annual_salary_usd",
                "max_annual_salary_usd", "salary_currency", "company", "company_object",
                "locations", "technology_slugs", "employment_statuses")


def trim(doc):
    out = {k: v for k, v in doc.items() if k in SHAPE_A_KEYS}
    if isinstance(out.get("company_object"), dict):
        out["company_object"] = {k: v for k, v in out["company_object"].items()
                                 if k in ("name", "industry")}
    if isinstance(out.get("locations"), list):
        out["locations"] = [{k: v for k, v in loc.items() if k in ("city", "country_code", "country_name")}
                            if isinstance(loc, dict) else loc for loc in out["locations"]]
    return out


def stage(folder, trimmed=True):
    """{(vacancy_id, source): doc} of feed keys not yet staged, first copy wins."""
    staged = {(r["vacancy_id"], r["source"])
              for r in pq.read_table(f"{folder}/staged_docs.parquet").to_pylist()}
    best = {}
    for row, doc in feed_objects(folder):
        key = (id_text(doc), row["source"])
        if key in staged:
            continue
        order = (row["ds"], row["file_path"], row["line_no"])
        if key not in best or order < best[key][0]:
            d = trim(doc) if trimmed and row["source"] == "theirstack" else doc
            best[key] = (order, d)
    return {k: v[1] for k, v in best.items()}


def canon(value):
    """JSON value in a canonical text form: sorted keys, whole floats as ints."""
    def norm(v):
        if isinstance(v, float) and v.is_integer():
            return int(v)
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        return v
    return json.dumps(norm(value), sort_keys=True)
