"""Statistics over numeric columns.

The pass over rows always runs in Spark as one aggregate (partial aggregation
on each executor, a tiny final merge).  Only k-by-k summaries of k columns
reach the driver (eigenvalues, variance inflation), and long result tables are
built with ``inline`` so they stay distributed.

Exact quantiles count the rows per distinct value (a distributed, map-side
combined aggregate) and pick the values at the wanted positions from sorted
ranges, so no task holds the values of a group.
``approx_quantiles`` gives bounded-memory answers for inputs with very many
distinct values.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.operators.ranges import picked_quantiles


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row, so its size is
    known) to every row: a broadcast equi-join on a constant key."""
    key = "__quarry_one"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner").drop(key))


def _long_table(df: DataFrame, structs: list[Column]) -> DataFrame:
    """One aggregate row holding a struct per result row, turned into rows."""
    return df.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------- correlation


def _moment_partials(cols: list[str]):
    """Per Arrow batch: the masked Gram matrices of the columns, flattened."""
    k = len(cols)

    def run(batches):
        acc = np.zeros((4, k, k))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            x0 = np.where(m > 0, x, 0.0)
            acc[0] += m.T @ m            # rows with both present
            acc[1] += x0.T @ m           # sum of a over rows with both present
            acc[2] += (x0 * x0).T @ m    # sum of a^2 over rows with both present
            acc[3] += x0.T @ x0          # sum of a*b over rows with both present
        yield pd.DataFrame({"m": [acc.ravel().tolist()]})

    return run


def moment_matrices(df: DataFrame, cols: Sequence[str]) -> dict[str, np.ndarray]:
    """Pairwise-complete moment sums of the columns.

    One aggregate finds each column's mean and deviation; the rows are then
    shifted and scaled by them, so sums keep their precision whatever the size of
    a column, and a constant column is exactly zero.  Each task folds its Arrow
    batches into four k-by-k matrices with numpy (``N[a,b]`` rows with a and b
    present, ``S[a,b]`` the sum of a over them, ``Q[a,b]`` the sum of a squared,
    ``P[a,b]`` the sum of a times b); Spark adds them up and only the 4 k^2 totals
    reach the driver, with the ``shift`` and ``scale`` of each column.
    """
    from quarry.session import ship_package
    ship_package(df.sparkSession)
    cols = list(cols)
    k = len(cols)
    sizes = df.select(*[_d(c).alias(f"c{i}") for i, c in enumerate(cols)]).agg(*[
        f(f"c{i}").alias(f"{name}{i}") for i in range(k)
        for name, f in (("lo", F.min), ("hi", F.max), ("mean", F.avg), ("sd", F.stddev_pop))]).first()
    shift, scale = np.zeros(k), np.ones(k)
    for i in range(k):
        lo, hi = sizes[f"lo{i}"], sizes[f"hi{i}"]
        if lo is not None:
            shift[i] = lo if lo == hi else sizes[f"mean{i}"]
            scale[i] = 1.0 if lo == hi else sizes[f"sd{i}"] or hi - lo
    x = df.select(*[((_d(c) - F.lit(float(shift[i]))) / F.lit(float(scale[i]))).alias(f"c{i}") for i, c in enumerate(cols)])
    names = [f"c{i}" for i in range(k)]
    parts = x.mapInPandas(_moment_partials(names), "m array<double>")
    total = parts.select(F.posexplode("m").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    flat = np.zeros(4 * k * k)
    for r in total.collect():
        flat[r["i"]] = r["v"]
    n, s_, q, p = flat.reshape(4, k, k)
    return {"N": n, "S": s_, "Q": q, "P": p, "cols": cols, "shift": shift, "scale": scale}


def pair_stats(mm: dict, a: int, b: int) -> tuple[int, float, float, float, float, float]:
    """n, means and centred sums (sxx of a, syy of b, sxy) over rows with a and b
    present; a centred sum of squares is exactly 0 if its side is constant there."""
    n = mm["N"][a, b]
    if n == 0:
        return 0, float("nan"), float("nan"), 0.0, 0.0, 0.0

    def side(i: int, j: int) -> tuple[float, float]:
        s, q = mm["S"][i, j], mm["Q"][i, j]
        centred = q - s * s / n
        return s, centred if centred > 1e-12 * q else 0.0  # the rest is rounding

    (sa, sxx), (sb, syy) = side(a, b), side(b, a)
    sxy = mm["P"][a, b] - sa * sb / n
    (oa, ob), (ua, ub) = mm["shift"][[a, b]], mm["scale"][[a, b]]
    return (int(n), float(oa + ua * sa / n), float(ob + ub * sb / n), float(sxx * ua * ua), float(syy * ub * ub),
            float(sxy * ua * ub))


def _pearson(n: int, sxx: float, syy: float, sxy: float) -> float | None:
    """r, or None if a side is constant or there are fewer than two rows."""
    if n < 2 or sxx <= 0 or syy <= 0:
        return None
    return float(max(-1.0, min(1.0, sxy / (math.sqrt(sxx) * math.sqrt(syy)))))


def pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """For each (a, b): rows with both present and the centred sums of squares
    and cross products over them: ``col_a, col_b, n, sxx, syy, sxy``."""
    cols = sorted({c for p in pairs for c in p})
    mm = moment_matrices(df, cols)
    idx = {c: i for i, c in enumerate(cols)}
    rows = []
    for a, b in pairs:
        n, _, _, sxx, syy, sxy = pair_stats(mm, idx[a], idx[b])
        rows.append((a, b, n, sxx, syy, sxy))
    return df.sparkSession.createDataFrame(
        rows, "col_a string, col_b string, n bigint, sxx double, syy double, sxy double")


def _r(n: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    ok = (n >= 2) & (sxx > 0) & (syy > 0)
    r = sxy / (F.sqrt(sxx) * F.sqrt(syy))
    # clamp rounding noise just outside [-1, 1]
    return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def corr_pair(df: DataFrame, a: str, b: str, nulls: str = "skip") -> DataFrame:
    """Pearson r of two columns; ``nulls='zero'`` counts a missing value as 0."""
    if nulls == "zero":
        df = df.select(F.coalesce(_d(a), F.lit(0.0)).alias(a), F.coalesce(_d(b), F.lit(0.0)).alias(b))
    m = pair_moments(df, [(a, b)])
    return m.select("col_a", "col_b", "n", _r(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"))


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """r for every unordered pair (``col_a < col_b`` by name) on pairwise
    complete rows: ``col_a, col_b, r, n``."""
    names = sorted(cols)
    pairs = list(itertools.combinations(names, 2))
    m = pair_moments(df, pairs)
    return m.select("col_a", "col_b", _r(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"), "n")


def corr_with(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """r of each column with ``target`` (pairwise complete): ``column_name, n, r``."""
    m = pair_moments(df, [(c, target) for c in cols])
    return m.select(F.col("col_a").alias("column_name"), "n",
                    _r(F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")).alias("r"))


def top_correlates(df: DataFrame, target: str, cols: Sequence[str], pos: int = 10, neg: int = 3) -> DataFrame:
    """Strongest positive (the target itself included) and negative correlates."""
    r = corr_with(df, target, list(cols)).filter(F.col("r").isNotNull())
    # both windows run over the k result rows only
    p = r.withColumn("position", F.row_number().over(Window.orderBy(F.col("r").desc(), F.col("column_name"))))
    n = r.withColumn("position", F.row_number().over(Window.orderBy(F.col("r").asc(), F.col("column_name"))))
    return (p.filter(F.col("position") <= pos).select(F.lit("positive").alias("side"), "position", "column_name", "r")
            .unionByName(n.filter(F.col("position") <= neg)
                         .select(F.lit("negative").alias("side"), "position", "column_name", "r"))
            .withColumn("position", F.col("position").cast("int")))


def _student_t_two_sided(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Two-sided tail probability of Student's t: I_{v/(v+t^2)}(v/2, 1/2)."""
    out = np.full(len(t), np.nan)
    for i, (tv, v) in enumerate(zip(t, dof)):
        if np.isnan(tv) or np.isnan(v) or v <= 0:
            continue
        x = v / (v + tv * tv)
        out[i] = _betainc(v / 2.0, 0.5, x)
    return out


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in itertools.count(1):  # the number of terms grows with the root of the larger parameter
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / (c if abs(c) > tiny else tiny)
        f *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / (c if abs(c) > tiny else tiny)
        delta = d * c
        f *= delta
        if not abs(delta - 1.0) >= 1e-15:
            break
    return math.exp(ln_front) * f / a


@F.pandas_udf(DoubleType())
def student_t_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Two-sided p-value of a t statistic (vectorised over a batch of result rows)."""
    return pd.Series(_student_t_two_sided(t.astype(float).to_numpy(), dof.astype(float).to_numpy()))


def corr_significance(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """r of each column with ``target``, its t statistic and two-sided p-value."""
    from quarry.session import ship_package
    ship_package(df.sparkSession)
    r = corr_with(df, target, list(cols))
    valid = (F.col("n") >= 3) & F.col("r").isNotNull()
    t = F.when(valid & (F.abs(F.col("r")) < 1),
               F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r"))))
    out = r.select("column_name", "n", F.when(valid, F.col("r")).alias("r"), t.alias("t"))
    p = (F.when(~valid, F.lit(None).cast("double"))
         .when(F.abs(F.col("r")) >= 1, F.lit(0.0))
         .otherwise(student_t_p_value(F.col("t"), (F.col("n") - 2).cast("double"))))
    return out.withColumn("p", p)


def prune_collinear(df: DataFrame, target: str, features: Sequence[str], threshold: float = 0.7) -> DataFrame:
    """Feature pairs with ``|r| > threshold``; from each, the member less
    correlated with the target is marked dropped (``col_b`` on a tie).  All
    pairs are judged at once on the original correlations, from one pass."""
    feats = sorted(features)
    cols = [target] + feats
    mm = moment_matrices(df, cols)

    def r_of(i: int, j: int) -> float | None:
        n, _, _, sxx, syy, sxy = pair_stats(mm, i, j)
        return _pearson(n, sxx, syy, sxy)

    to_target = {c: r_of(i + 1, 0) for i, c in enumerate(feats)}
    rows = []
    for i, a in enumerate(feats):
        for j in range(i + 1, len(feats)):
            b = feats[j]
            r = r_of(i + 1, j + 1)
            if r is None or abs(r) <= threshold:
                continue
            ra = abs(to_target[a]) if to_target[a] is not None else -1.0
            rb = abs(to_target[b]) if to_target[b] is not None else -1.0
            rows.append((a, b, r, a if ra < rb else b))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double, dropped string")


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[_d(c).alias(c) for c in cols]).dropna(how="any")


def covariance_summary(df: DataFrame, cols: Sequence[str], centred: bool = True) -> tuple[int, np.ndarray]:
    """Row count and the k-by-k matrix of sample covariances (``centred``) or
    raw cross products ``X'X`` (uncentred) of complete rows, from one pass."""
    cols = list(cols)
    mm = moment_matrices(df, cols)
    n = int(mm["N"][0, 0]) if cols else 0
    shift, scale = mm["shift"], mm["scale"]
    total = np.diag(mm["S"])
    if not centred:
        across = np.outer(shift, scale * total)
        return n, np.outer(scale, scale) * mm["P"] + across + across.T + n * np.outer(shift, shift)
    if n < 2:
        return n, np.full((len(cols), len(cols)), np.nan)
    return n, np.outer(scale, scale) * (mm["P"] - np.outer(total, total) / n) / (n - 1)


def corr_eigenvalues(df: DataFrame, cols: Sequence[str], above: float = 0.1) -> DataFrame:
    """Eigenvalues of the correlation matrix over complete rows, constant
    columns left out; largest first, rounded half-even to 4 places."""
    spark = df.sparkSession
    rows = complete_rows(df, cols)
    n, cov = covariance_summary(rows, cols, centred=True)
    keep = [i for i in range(len(cols)) if n >= 2 and np.isfinite(cov[i, i]) and cov[i, i] > 0]
    vals: list[float] = []
    if keep:
        c = cov[np.ix_(keep, keep)]
        sd = np.sqrt(np.diag(c))
        corr = c / np.outer(sd, sd)
        np.fill_diagonal(corr, 1.0)
        vals = sorted(np.linalg.eigvalsh(corr).tolist(), reverse=True)
    data = [(i + 1, float(v)) for i, v in enumerate(vals)]
    out = spark.createDataFrame(data, "position int, eigenvalue double")
    out = out.withColumn("eigenvalue", F.bround("eigenvalue", 4))
    return out.withColumn("above_threshold", F.col("eigenvalue") > F.lit(above))


def vif(df: DataFrame, cols: Sequence[str], centred: bool = False, limit: float = 5.0) -> DataFrame:
    """Variance inflation factor of each column on the others.

    Uncentred by default: with ``G = X'X`` over complete rows, the factor of
    column i is ``G[i,i] * inv(G)[i,i]``.  A singular ``G`` gives NULL factors,
    all flagged high.
    """
    spark = df.sparkSession
    rows = complete_rows(df, cols)
    n, g = covariance_summary(rows, cols, centred=centred)
    k = len(cols)
    size = np.sqrt(np.diag(g))
    singular = (n == 0) or not np.all(np.isfinite(g)) or not np.all(size > 0)
    if not singular:
        g = g / np.outer(size, size)  # factors don't depend on the columns' size, nor should the rank
        singular = np.linalg.matrix_rank(g) < k
    data = []
    if singular:
        data = [(c, None, True) for c in cols]
    else:
        inv = np.linalg.inv(g)
        for i, c in enumerate(cols):
            v = float(g[i, i] * inv[i, i])
            data.append((c, v, v > limit))
    return spark.createDataFrame(data, "column_name string, vif double, high boolean")


def linear_fit(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """Least-squares line of ``y`` on each ``x`` over rows with both present:
    ``column_name, n, slope, intercept, r2``; NULL when n < 2 or x is constant."""
    cols = [y] + [x for x in xs if x != y]
    mm = moment_matrices(df, cols)
    rows = []
    for i, x in enumerate(cols[1:], start=1):
        n, mx, my, sxx, syy, sxy = pair_stats(mm, i, 0)
        if n < 2 or sxx <= 0:
            rows.append((x, n, None, None, None))
            continue
        slope = sxy / sxx
        r2 = 1.0 if syy <= 0 else min(1.0, (sxy / sxx) * (sxy / syy))
        rows.append((x, n, float(slope), float(my - slope * mx), float(r2)))
    return df.sparkSession.createDataFrame(rows, "column_name string, n bigint, slope double, intercept double, "
                                                 "r2 double")


def ridge_fit(df: DataFrame, y: str, xs: Sequence[str], penalty: float = 1e-3) -> tuple[dict[str, float], float]:
    """Weights of a linear model of ``y`` on many features at once, and its intercept.

    Only the matrix of covariances comes to the driver.  ``penalty``, a share of each
    feature's variance, keeps weights finite where features repeat each other; a
    constant feature gets no weight.  Columns must not hold NULL.
    """
    cols = [*xs, y]
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    if means[y] is None:
        return dict.fromkeys(xs, 0.0), 0.0
    mm = moment_matrices(df, cols)
    g = np.array([[pair_stats(mm, *sorted((i, j)))[5 if i != j else 3] for j in range(len(cols))] for i in range(len(cols))])
    size = np.sqrt(np.diag(g)[:-1])
    used = np.flatnonzero(size > 0)
    weights = np.zeros(len(xs))
    if len(used):
        scaled = g[np.ix_(used, used)] / np.outer(size[used], size[used]) + penalty * np.eye(len(used))
        weights[used] = np.linalg.solve(scaled, g[used, -1] / size[used]) / size[used]
    found = dict(zip(xs, weights.tolist()))
    return found, float(means[y] - sum(w * means[x] for x, w in found.items()))


# --------------------------------------------------------------------------- distributions


def value_frequencies(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-NULL value (and group): the compact input of exact quantiles."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias("__freq")))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated quantiles (position ``(n - 1) * q``) per group, plus n.

    Returns ``*by, n, q`` where ``q`` is an array aligned with ``probs``.
    """
    return picked_quantiles(value_frequencies(df, value, by), value, "__freq", probs, by)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles within a rank error of ``n / accuracy``, in bounded memory per group."""
    return df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy).alias("q"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column.

    The columns are unpivoted in one scan to ``(column_name, v)`` rows, so all
    statistics come from one grouped aggregate plus the quantile aggregate.
    """
    cols = list(cols)
    long = df.select(*[_d(c).alias(c) for c in cols]).unpivot([], cols, "column_name", "v")
    moments = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    qs = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"])
    j = moments.join(qs, "column_name", "left")
    return j.select("column_name", "count", "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group (a NULL key is a group)."""
    by = list(by)
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75], by).select(
        *by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("hi", F.col("q3") + 1.5 * F.col("iqr"))
    fences = q.select(*[F.col(b).alias(f"__k_{b}") for b in by], "lo", "hi")
    freq = value_frequencies(df, value, by)
    if by:
        cond = [F.col(b).eqNullSafe(F.col(f"__k_{b}")) for b in by]
        j = freq.join(fences, cond, "inner")
    else:
        j = attach_scalars(freq, fences)
    v = F.col(value).cast("double")
    w = j.groupBy(*by).agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi"), v)).alias("upper_whisker"),
        F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("__freq")).otherwise(0)).alias("outliers"))
    if by:
        w = w.select(*[F.col(b).alias(f"__k_{b}") for b in by], "lower_whisker", "upper_whisker", "outliers")
        out = q.join(w, [F.col(b).eqNullSafe(F.col(f"__k_{b}")) for b in by], "left")
    else:
        out = attach_scalars(q, w)
    return out.select(*by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("bigint").alias("outliers"))


def scalar_stats(df: DataFrame, value: str) -> dict:
    """Count, mean, sample and population deviation, min and max of one column
    (one aggregate; a handful of numbers reach the driver)."""
    v = _d(value)
    row = df.agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("s"),
                 F.stddev_pop(v).alias("sd"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    return row.asDict()


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width counts from min to max; the last bin also holds the max;
    empty bins are listed with 0."""
    spark = df.sparkSession
    st = scalar_stats(df, value)
    if not st["n"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(st["lo"]), float(st["hi"])
    v = _d(value)
    if lo == hi:
        return df.filter(v.isNotNull()).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(0).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "count")
    w = (hi - lo) / bins
    b = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int")
    # a value on an edge may have been rounded across it: hold it against the bin's own bounds
    b = F.when(v < F.lit(lo) + b * F.lit(w), b - 1).when(v >= F.lit(lo) + (b + 1) * F.lit(w), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    counts = df.filter(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def density_curve(df: DataFrame, value: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density on an equally spaced grid from min to max,
    bandwidth ``s * n^(-1/5)``; one aggregate holds every grid point."""
    spark = df.sparkSession
    st = scalar_stats(df, value)
    n, s = st["n"], st["s"]
    if not n or n < 2 or not s:
        return spark.createDataFrame([], "grid_index int, x double, density double")
    lo, hi = float(st["lo"]), float(st["hi"])
    h = float(s) * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    xs = [lo + i * step for i in range(points)]
    xs[-1] = hi
    v = _d(value)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    aggs = [F.sum(F.exp(-0.5 * F.pow((F.lit(x) - v) / F.lit(h), 2))).alias(f"d{i}") for i, x in enumerate(xs)]
    one = df.filter(v.isNotNull()).agg(*aggs)
    structs = [F.struct(F.lit(i).alias("grid_index"), F.lit(x).alias("x"),
                        (F.col(f"d{i}") * F.lit(norm)).alias("density")) for i, x in enumerate(xs)]
    return _long_table(one, structs)


QQ_PROBABILITIES = [round(i / 100, 2) for i in range(1, 100)]


def normal_qq(df: DataFrame, value: str, probs: Sequence[float] = QQ_PROBABILITIES) -> DataFrame:
    """Sample quantiles against a fitted normal's quantiles on a probability grid."""
    q = exact_quantiles(df, value, probs)
    v = _d(value)
    fit = df.agg(F.avg(v).alias("m"), F.stddev_pop(v).alias("sd"))
    z = [NormalDist().inv_cdf(p) for p in probs]
    j = attach_scalars(q, fit)
    structs = [F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias("sample_quantile"),
                        (F.col("m") + F.col("sd") * F.lit(zi)).alias("theoretical_quantile"))
               for i, (p, zi) in enumerate(zip(probs, z))]
    return j.select(F.inline(F.array(*structs)))


def sigma_filter(df: DataFrame, value: str, k: float = 3.0) -> DataFrame:
    """Rows with ``value <= mean + k * sample stddev`` (upper side only; NULL dropped)."""
    st = scalar_stats(df, value)
    if st["mean"] is None:
        return df.filter(F.lit(False))
    cut = float(st["mean"]) + k * float(st["s"] or 0.0)
    return df.filter(_d(value) <= F.lit(cut))


def geo_density(df: DataFrame, lat: str = "latitude", lon: str = "longitude", cell: float = 0.01) -> DataFrame:
    """Listings per square cell and the centre of all points, repeated on each row."""
    pts = df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    centre = pts.agg(F.avg(lat).alias("center_lat"), F.avg(lon).alias("center_lon"))
    cells = pts.groupBy(F.floor(F.col(lat) / cell).cast("bigint").alias("cell_lat"),
                        F.floor(F.col(lon) / cell).cast("bigint").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("listings"))
    return attach_scalars(cells, centre)
