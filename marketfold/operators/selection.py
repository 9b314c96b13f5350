"""Exact order statistics without sorting a whole group in one task.

Exact quantiles, exact stratified splits and exact fold cuts all need "the row
at rank k of a group".  Ranking a whole group with a window would put the
group (a feature over all training rows, or a whole label class) in a single
task.  Instead:

1. ``percentile_approx`` (a mergeable sketch, partial-aggregated map-side)
   brackets each target rank between two values, at fractions ``p - margin``
   and ``p + margin``;
2. one pass counts, per target, the rows strictly below the bracket and the
   rows inside it, and checks the target rank falls inside.  The sketch's rank
   error (n / accuracy) is ten times smaller than the margin, so a bracket can
   only miss when the group has fewer than about 1 / margin rows; such a
   target widens to its whole (small) group;
3. only the rows inside a bracket (about ``2 * margin`` of the group) are
   ranked with a window, and the row at ``k - below`` is the answer.

The value column must be numeric; ``tie_cols`` break ties so that the order
is total and the answer is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MARGIN = 0.001
DEFAULT_ACCURACY = 10000


def select_ranks(values: DataFrame, group_cols: list, value_col: str, targets: DataFrame,
                 fractions: list, tie_cols: tuple = (), margin: float = DEFAULT_MARGIN,
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Rows at the requested ranks.

    ``targets`` has ``group_cols``, ``target`` (an id), ``p`` (one of
    ``fractions``, near which the rank lies) and ``k`` (0-based rank in the
    order ``value_col, *tie_cols``).  Returns the target columns plus
    ``value_col`` and ``tie_cols`` of the selected row; a target whose rank is
    outside its group gives no row.
    """
    points = sorted({min(max(p + s * margin, 0.0), 1.0) for p in fractions for s in (-1, 1)})
    sketch = values.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, points, accuracy).alias("_q"))
    idx = {p: i for i, p in enumerate(points)}
    lo_i = F.create_map(*[x for p in fractions for x in (F.lit(p), F.lit(idx[min(max(p - margin, 0.0), 1.0)]))])
    hi_i = F.create_map(*[x for p in fractions for x in (F.lit(p), F.lit(idx[min(max(p + margin, 0.0), 1.0)]))])
    brackets = targets.join(sketch, group_cols).select(
        *group_cols, "target", "p", "k",
        F.get(F.col("_q"), lo_i[F.col("p")]).alias("_lo"),
        F.get(F.col("_q"), hi_i[F.col("p")]).alias("_hi"))

    v = F.col(value_col)
    counted = values.join(F.broadcast(brackets), group_cols).groupBy(
        *group_cols, "target", "p", "k", "_lo", "_hi").agg(
        F.count_if(v < F.col("_lo")).alias("_below"),
        F.count_if((v >= F.col("_lo")) & (v <= F.col("_hi"))).alias("_inside"))
    ok = (F.col("_below") <= F.col("k")) & (F.col("k") < F.col("_below") + F.col("_inside"))
    checked = counted.select(
        *group_cols, "target", "k",
        F.when(ok, F.col("_lo")).alias("_lo"), F.when(ok, F.col("_hi")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"))

    direct = None
    if not tie_cols:
        # A bracket collapsed onto one value (heavy ties) already is the answer:
        # no need to rank a possibly large block of equal values.
        single = F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi"))
        direct = checked.where(single).select(
            *group_cols, "target", "k", F.col("_lo").cast(values.schema[value_col].dataType)
            .alias(value_col))
        checked = checked.where(~single)

    lo_ok = F.col("_lo").isNull() | (v >= F.col("_lo"))
    hi_ok = F.col("_hi").isNull() | (v <= F.col("_hi"))
    cand = values.join(F.broadcast(checked), group_cols).where(lo_ok & hi_ok)
    w = Window.partitionBy(*group_cols, "target").orderBy(value_col, *tie_cols)
    ranked = cand.withColumn("_r", F.row_number().over(w) - 1 + F.col("_below"))
    out = ranked.where(F.col("_r") == F.col("k")).select(
        *group_cols, "target", "k", value_col, *tie_cols)
    return out if direct is None else out.unionByName(direct)


def exact_quantiles(df: DataFrame, columns: list, fractions: list, task_values: int = 10000,
                    accuracy: int = DEFAULT_ACCURACY) -> dict:
    """{column: [interpolated quantile of each fraction]} over values that are neither null nor NaN.

    Every pass is one aggregate over all columns.  The values around a rank are
    narrowed by sketches, each inside the last, until at most ``task_values`` are
    left or all are equal; only these are sorted.  A column without values gives
    None.
    """
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    sizes = df.agg(*[F.count(value[c]) for c in columns]).first()
    spots = [{"c": c, "at": p * (n - 1), "k": int(p * (n - 1)), "next": min(int(p * (n - 1)) + 1, n - 1), "below": 0, "inside": n, "lo": None, "hi": None}
             for c, n in zip(columns, sizes) if n for p in fractions]

    def held(s):
        v = value[s["c"]]
        return F.when((v >= s["lo"]) & (v <= s["hi"]), v) if s["lo"] is not None else v

    while wide := [s for s in spots if s["inside"] > task_values and (s["lo"] is None or s["lo"] < s["hi"])]:
        share = lambda s, k, side: min(max((k - s["below"]) / s["inside"] + side * 2 / accuracy, 0.0), 1.0)
        ends = df.agg(*[F.percentile_approx(held(s), [share(s, s["k"], -1), share(s, s["next"], 1)], accuracy) for s in wide]).first()
        counts = df.agg(*[F.struct(F.count_if(value[s["c"]] < lo), F.count_if(value[s["c"]] <= hi)) for s, (lo, hi) in zip(wide, ends)]).first()
        before = [s["inside"] for s in wide]
        for s, (lo, hi), (below, upto) in zip(wide, ends, counts):
            if below <= s["k"] and s["next"] < upto:
                s.update(lo=lo, hi=hi, below=below, inside=upto - below)
        if before == [s["inside"] for s in wide]:
            break
    sort = [s for s in spots if s["lo"] is None or s["lo"] < s["hi"]]
    picked = df.agg(*[F.slice(F.array_sort(F.collect_list(held(s))), s["k"] - s["below"] + 1, s["next"] - s["k"] + 1) for s in sort]).first() if sort else []
    for s, values in zip(sort, picked):
        s["lo"], s["hi"] = values[0], values[-1]
    found = {c: [] for c in columns}
    for s in spots:
        found[s["c"]].append(s["lo"] + (s["at"] - s["k"]) * (s["hi"] - s["lo"]))
    return {c: q or [None] * len(fractions) for c, q in found.items()}
