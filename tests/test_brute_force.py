"""Jobs without an exact SQL statement, checked against plain-Python brute force or their error bounds."""

import csv
import math
import os
import re

import duckdb
import numpy as np
import pytest
from attrition.plans import served_scores
from attrition.schema import SNAPSHOT_FIELDS
from tests.helpers import duck

LONGS = {n for n, t in SNAPSHOT_FIELDS if t.simpleString() == "bigint"}
DOUBLES = {n for n, t in SNAPSHOT_FIELDS if t.simpleString() == "double"}
BOOLS = {n for n, t in SNAPSHOT_FIELDS if t.simpleString() == "boolean"}


def _typed(text, name):
    if text is None:
        return None
    t = text.strip(" ")
    if name in LONGS:
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None
    if name in DOUBLES:
        try:
            v = float(t)
        except ValueError:
            return None
        return None if math.isnan(v) else v
    if name in BOOLS:
        low = t.lower()
        return True if low in ("true", "1", "yes") else False if low in ("false", "0", "no") else None
    return text if text != "" else None


def _exports_by_hand(tables_dir):
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line "
        f"FROM read_parquet('{tables_dir}/snapshot_files.parquet')"
    ).fetchall()
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    ingested, failures = {}, {}
    required = [n for n, _ in SNAPSHOT_FIELDS]
    for f, lines in files.items():
        if 1 not in lines:
            continue
        header = lines[1].lstrip("﻿").removesuffix("\r").split(",")
        records = {n: l.removesuffix("\r") for n, l in lines.items() if n > 1 and l.removesuffix("\r") != ""}
        if not records or any(c not in header for c in required):
            continue
        for n, text in records.items():
            fields = next(csv.reader([text]))
            raw = {c: (fields[header.index(c)] if header.index(c) < len(fields) else None) for c in required}
            ingested[(f, n)] = tuple(_typed(raw[c], c) for c in required)
            for c in required:
                if c in LONGS | DOUBLES | BOOLS and raw[c] not in (None, "") and _typed(raw[c], c) is None:
                    count, example = failures.get((f, c), (0, None))
                    failures[(f, c)] = (count + 1, raw[c] if example is None else min(example, raw[c]))
    return ingested, failures


def test_approx_deciles_within_one_percent_of_rank(spark, sf001):
    latest = duck(sf001).sql(served_scores.LATEST_SERVED_SCORES_SQL).fetchall()
    by_window = {}
    for w, _, s, _, _ in latest:
        by_window.setdefault(w, []).append(s)
    for r in served_scores.approx_score_deciles(spark, sf001).collect():
        values = np.array(by_window[r["window_id"]])
        n, q, v = len(values), r["q"], r["value"]
        assert (values <= v).sum() / n >= q - 0.01
        assert (values >= v).sum() / n >= 1 - q - 0.01


def test_approx_distinct_within_five_percent(spark, sf001):
    con = duck(sf001)
    scored = dict(con.sql("SELECT window_id, count(DISTINCT customer_id) FROM served_scores GROUP BY 1").fetchall())
    requesting = dict(
        con.sql(
            "SELECT strftime(event_time, '%Y-%m'), count(DISTINCT customer_id) FROM score_requests "
            "WHERE customer_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    rows = served_scores.approx_distinct_customers_per_window(spark, sf001).collect()
    assert {r["window_id"] for r in rows} == set(scored)
    for r in rows:
        assert abs(r["scored_customers"] - scored[r["window_id"]]) <= 0.05 * scored[r["window_id"]]
        exact = requesting.get(r["window_id"], 0)
        assert abs(r["requesting_customers"] - exact) <= 0.05 * exact


def _auc(y, p):
    pos, neg = p[y == 1], p[y == 0]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def _ap(y, p):
    total = 0.0
    for s in np.unique(p):
        at = p == s
        above = p >= s
        total += y[at].sum() / y.sum() * (y[above].sum() / above.sum())
    return total
