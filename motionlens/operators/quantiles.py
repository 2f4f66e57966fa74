"""Exact and approximate quantiles of many columns.

Exact quantiles use linear interpolation at 0-based position p * (n - 1). They are found by narrowing, for all
columns at once and in the same way at every size: a mergeable quantile sketch brackets each wanted position, exact
counts confirm the bracket, and the values inside it are bracketed again until they are few enough to sort. Columns are
read as (column, value) pairs, so the plan stays small however many there are. Order statistics within groups are found
by distributed histogram refinement. Hot values need no special care: those at the ends of a bracket are only counted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Buckets per range and round of the refinement within groups.
BUCKETS = 1024
# A range holding at most this many values is finished by sorting those values.
SMALL_RANGE = 4096
# Positions a sketch can tell apart, and the evenly spaced ones it is asked for.
SKETCH = 10_000
GRID = 256


def positions(n: int, p: float) -> tuple[int, int, float]:
    """Lower and upper 0-based positions around p * (n - 1) and the interpolation weight."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, math.ceil(pos), pos - lo


def interpolate(lower: float, upper: float, lo: int, hi: int, pos: float) -> float:
    """Spark's interpolation between the values at two neighbouring positions."""
    if lo == hi:
        return lower
    return (hi - pos) * lower + (pos - lo) * upper


class _Span(NamedTuple):
    """The values of column `column` between lo and hi, both left out; `below` values lie at lo or before it."""

    column: int
    lo: float
    hi: float
    below: int


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], small: int = SMALL_RANGE) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column, nulls left out; None for an empty column.

    `df` is read three times, and twice more for every factor of about 100 beyond a million rows, so pass a stored
    table.
    """
    pairs = F.array(*(F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)))
    values = df.select(F.inline(pairs)).where("v IS NOT NULL")
    rulers = _rulers(values, [_Span(i, -math.inf, math.inf, 0) for i in range(len(columns))])
    sizes = {s.column: r["n"] for s, r in rulers.items()}
    # What is wanted of each column, as (column, quantile, position), and the span it lies in.
    open_ = {(s.column, i, k): s for s in rulers for i, p in enumerate(probs) for k in positions(sizes[s.column], p)[:2]}
    found: dict[tuple[int, int], float] = {}
    while open_:
        large = {}
        for (span, quantile, lo, hi), row in _counted(values, open_, rulers).items():
            first, last = span.below + row["before"] + row["at_lo"], span.below + row["before"] + row["at_lo"] + row["inside"]
            for c, i, k in [key for key, s in open_.items() if s == span and key[1] == quantile]:
                if k < first - row["at_lo"]:
                    large[c, i, k] = _Span(c, span.lo, lo, span.below)
                elif k < first:
                    found[c, k] = lo
                elif k < last:
                    large[c, i, k] = _Span(c, lo, hi, first)
                elif k < last + row["at_hi"]:
                    found[c, k] = hi
                else:
                    large[c, i, k] = _Span(c, hi, span.hi, last + row["at_hi"])
        if not large:
            break
        rulers = _rulers(values, sorted(set(large.values())), small)
        found |= {(c, k): rulers[s]["sorted"][k - s.below] for (c, _, k), s in large.items() if rulers[s]["n"] <= small}
        open_ = {key: s for key, s in large.items() if rulers[s]["n"] > small}
    out: dict[str, list[float | None]] = {}
    for c, name in enumerate(columns):
        n = sizes.get(c, 0)
        ends = [positions(n, p)[:2] for p in probs] if n else []
        out[name] = [interpolate(found[c, i], found[c, j], i, j, p * (n - 1)) for p, (i, j) in zip(probs, ends)] or [None] * len(probs)
    return out


def _within(values: DataFrame, spans: Sequence[tuple], names: str) -> DataFrame:
    """The values of each span, beside the span's number `s`. There are a few spans per column."""
    table = values.sparkSession.createDataFrame([(i, *map(_plain, s)) for i, s in enumerate(spans)], f"s int, {names}")
    return values.join(F.broadcast(table), "column").where("v > from AND v < to")


def _plain(x: float) -> float | int:
    return x if isinstance(x, int) else float(x)


def _rulers(values: DataFrame, spans: Sequence[_Span], small: int = 0) -> dict[_Span, Row]:
    """Per span: its size, and evenly spaced quantiles of it from a sketch; or all values in order, if they are few."""
    inside = _within(values, spans, "column int, from double, to double, below long")
    sizes = {r["s"]: r["n"] for r in inside.groupBy("s").agg(F.count("*").alias("n")).collect()} if small else {}
    few = [i for i, n in sizes.items() if n <= small]
    marks = F.percentile_approx("v", [i / GRID for i in range(GRID + 1)], SKETCH).alias("marks")
    found = {}
    if few:
        rows = inside.where(F.col("s").isin(few)).groupBy("s").agg(F.count("*").alias("n"), F.sort_array(F.collect_list("v")).alias("sorted")).collect()
        found |= {spans[r["s"]]: r for r in rows}
    if len(few) < len(spans):
        rows = inside.where(~F.col("s").isin(few)).groupBy("s").agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most"), marks).collect()
        found |= {spans[r["s"]]: r for r in rows}
    return found


def _counted(values: DataFrame, open_: Mapping[tuple[int, int, int], _Span], rulers: Mapping[_Span, Row]) -> dict[tuple[_Span, int, float, float], Row]:
    """For each quantile, two values of its span that the sketch puts around it, and how many values of the span lie
    before, at and between them. The counts are exact, so a bracket that missed does no harm."""
    brackets = []
    for span, quantile in sorted({(s, i) for (_, i, _), s in open_.items()}):
        ruler = rulers[span]
        shares = [(k - span.below) / ruler["n"] * GRID for (_, i, k), s in open_.items() if (s, i) == (span, quantile)]
        first, last = math.floor(min(shares)) - 1, math.ceil(max(shares)) + 2
        brackets.append((span, quantile, ruler["marks"][first] if first > 0 else ruler["least"], ruler["marks"][last] if last < GRID else ruler["most"]))
    inside = _within(values, [(*s[:3], lo, hi) for s, _, lo, hi in brackets], "column int, from double, to double, lo double, hi double")
    counts = {"before": "v < lo", "at_lo": "v = lo", "inside": "v > lo AND v < hi", "at_hi": "v = hi AND hi > lo"}
    rows = inside.groupBy("s").agg(*(F.count_if(F.expr(c)).alias(name) for name, c in counts.items())).collect()
    return {brackets[r["s"]]: r for r in rows}


def select_ranks(long: DataFrame, wanted: Mapping, buckets: int = BUCKETS, small: int = SMALL_RANGE) -> dict:
    """Exact order statistics by group: value at each wanted 0-based rank of column v within group g.

    `long` has columns g and v (no nulls); `wanted` maps a group to the ranks wanted. Returns a dict
    keyed by (group, rank). Every round is one distributed aggregate; only histograms reach the driver.
    """
    spark = long.sparkSession
    long = long.select(F.col("g").cast("string").alias("g"), F.col("v").cast("double").alias("v"))
    wanted = {str(g): r for g, r in wanted.items()}
    first = long.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    init = {r["g"]: r for r in first}
    # open ranges: id -> dict(g, lo, hi, below, ranks)
    ranges = {}
    result: dict = {}
    for g, ranks in wanted.items():
        if g not in init:
            continue
        ranges[len(ranges)] = {"g": g, "lo": init[g]["lo"], "hi": init[g]["hi"], "below": 0, "ranks": sorted(ranks)}
    while ranges:
        for rid in [r for r, s in ranges.items() if s["lo"] == s["hi"]]:
            for k in ranges[rid]["ranks"]:
                result[(ranges[rid]["g"], k)] = ranges[rid]["lo"]
            del ranges[rid]
        if not ranges:
            break
        spec = spark.createDataFrame(
            [(rid, s["g"], float(s["lo"]), float(s["hi"])) for rid, s in ranges.items()],
            "rid int, rg string, rlo double, rhi double",
        )
        joined = long.join(F.broadcast(spec), (F.col("g") == F.col("rg")) & F.col("v").between(F.col("rlo"), F.col("rhi")))
        bucket = F.least(
            F.floor((F.col("v") - F.col("rlo")) / (F.col("rhi") - F.col("rlo")) * F.lit(float(buckets))),
            F.lit(buckets - 1),
        ).cast("int")
        hist = joined.groupBy("rid", bucket.alias("b")).agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
        ).collect()
        by_range: dict[int, list] = {}
        for h in hist:
            by_range.setdefault(h["rid"], []).append(h)
        nxt = {}
        small_ranges = {}
        for rid, s in ranges.items():
            cells = sorted(by_range.get(rid, []), key=lambda h: h["b"])
            below = s["below"]
            groups: dict[int, list[int]] = {}
            for k in s["ranks"]:
                cum = below
                for i, h in enumerate(cells):
                    if k < cum + h["n"]:
                        groups.setdefault(i, []).append(k)
                        break
                    cum += h["n"]
            cum = below
            for i, h in enumerate(cells):
                if i in groups:
                    child = {"g": s["g"], "lo": h["lo"], "hi": h["hi"], "below": cum, "ranks": groups[i], "n": h["n"]}
                    if h["lo"] != h["hi"] and h["n"] <= small:
                        small_ranges[len(small_ranges)] = child
                    else:
                        nxt[len(nxt)] = child
                cum += h["n"]
        if small_ranges:
            spec2 = spark.createDataFrame(
                [(rid, s["g"], float(s["lo"]), float(s["hi"])) for rid, s in small_ranges.items()],
                "rid int, rg string, rlo double, rhi double",
            )
            vals = (
                long.join(F.broadcast(spec2), (F.col("g") == F.col("rg")) & F.col("v").between(F.col("rlo"), F.col("rhi")))
                .groupBy("rid")
                .agg(F.sort_array(F.collect_list("v")).alias("vs"))
                .collect()
            )
            for r in vals:
                s = small_ranges[r["rid"]]
                for k in s["ranks"]:
                    result[(s["g"], k)] = r["vs"][k - s["below"]]
        ranges = {i: s for i, s in enumerate(nxt.values())}
    return result


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], relative_error: float) -> dict[str, list[float]]:
    """Quantiles from Spark's mergeable quantile sketch, rank error at most relative_error * n."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(*[F.percentile_approx(F.col(c), list(probs), accuracy).alias(c) for c in columns]).first()
    return {c: [float(v) for v in row[c]] if row[c] is not None else [None] * len(probs) for c in columns}
