"""Full-data sums of the quantile update, fused into one pass over the rows.

For a design ``(by..., y, x array<double>)``, coefficient vectors per quantile
level and a bandwidth, one pass returns, per group:

* ``n``            - row count
* ``gram``         - lower triangle ``sum x_i x_j`` (i >= j)
* ``score``        - ``sum x_i (tau - 1[r < 0])`` per tau, residuals snapped to 0
                     when ``|r| < 1e-9 (1 + |y|)`` (``ties="below"`` uses ``r <= 0``)
* ``kernel_sum``   - ``sum phi(r / h)`` per tau
* ``loss``         - ``sum r (tau - 1[r < 0])`` per tau
* ``below``/``at_or_below`` - counts of ``r < 0`` and ``r <= 0`` per tau

The result is long: ``(by..., quantity, tau, i, j, value)``; ``tau``, ``i``
and ``j`` are null where they do not apply. Its size depends on p, the number
of levels and groups, never on the number of rows.

Two physical paths give the same numbers. While a pass needs at most
``NATIVE_SUM_LIMIT`` sums it is a plain ``agg`` of column expressions (generated
code, partial aggregation). Wider passes make the generated aggregate too large
to compile well, so each task instead folds its Arrow batches with NumPy
(``X.T @ X``) and emits one partial row per sum; Spark adds the partials in a
grouped aggregate. Measured on 600,000 rows with 4 terms and 3 levels (35
sums), the Arrow path took 0.7 s against 1.6 s for the generated aggregate.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NATIVE_SUM_LIMIT = 24
SNAP = 1e-9
_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)

QUANTITIES = ("n", "gram", "score", "kernel_sum", "loss", "below", "at_or_below")


def _long_schema(df: DataFrame, by) -> T.StructType:
    fields = [df.schema[c] for c in by]
    return T.StructType(
        fields
        + [
            T.StructField("quantity", T.StringType()),
            T.StructField("tau", T.DoubleType()),
            T.StructField("i", T.IntegerType()),
            T.StructField("j", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
        ]
    )


def sum_count(p: int, n_taus: int, gram: bool = True) -> int:
    return (p * (p + 1) // 2 if gram else 0) + n_taus * (p + 4) + 1


def sufficient_sums(df: DataFrame, p: int, taus, betas, h, by=(), gram: bool = True,
                    path: str | None = None, ties: str = "above") -> DataFrame:
    """Fused sums for global coefficient vectors.

    ``betas``: {tau: vector of length p}; ``h``: one bandwidth or {tau: h}. For
    a coefficient vector per group use :func:`grouped_sufficient_sums`.
    """
    taus = [float(t) for t in taus]
    hs = {t: float(h[t] if isinstance(h, dict) else h) for t in taus} if h is not None else None
    chosen = path or ("native" if sum_count(p, len(taus), gram) <= NATIVE_SUM_LIMIT else "arrow")
    if chosen == "native":
        lits = {t: [F.lit(float(b)) for b in betas[t]] for t in taus}
        hcols = {t: F.lit(hs[t]) for t in taus} if hs else None
        return _native(df, p, taus, lits, hcols, by, gram, ties)
    return _arrow(df, p, taus, {t: np.asarray(betas[t], float) for t in taus}, hs, by, gram, ties)


def grouped_sufficient_sums(df: DataFrame, p: int, taus, coef: DataFrame, by, gram: bool = True) -> DataFrame:
    """Fused sums where each group has its own coefficients and bandwidth.

    ``coef`` holds ``(by..., tau, beta array<double>, h)``; it is pivoted to one
    row per group and joined to the data on the group keys (a shuffle join, or
    a broadcast join when the optimizer finds the side small).
    """
    taus = [float(t) for t in taus]
    wide = coef.groupBy(*by).agg(
        *[F.first(F.when(F.col("tau") == t, F.col("beta")), ignorenulls=True).alias(f"_b{k}")
          for k, t in enumerate(taus)],
        *[F.first(F.when(F.col("tau") == t, F.col("h")), ignorenulls=True).alias(f"_h{k}")
          for k, t in enumerate(taus)],
    )
    joined = df.join(wide, list(by))
    lits = {t: [F.col(f"_b{k}")[m] for m in range(p)] for k, t in enumerate(taus)}
    hcols = {t: F.col(f"_h{k}") for k, t in enumerate(taus)}
    return _native(joined, p, taus, lits, hcols, by, gram)


def _native(df, p, taus, beta_cols, h_cols, by, gram, ties="above"):
    # Project the terms, residuals and bandwidths once; the aggregate then only
    # sums simple products of projected columns.
    y = F.col("y")
    cols = [F.col(c) for c in by] + [y.alias("_y")] + [F.col("x")[k].alias(f"_x{k}") for k in range(p)]
    for m, t in enumerate(taus):
        fit = F.col("x")[0] * beta_cols[t][0]
        for k in range(1, p):
            fit = fit + F.col("x")[k] * beta_cols[t][k]
        cols.append((y - fit).alias(f"_r{m}"))
        if h_cols is not None:
            cols.append(h_cols[t].cast("double").alias(f"_h{m}"))
    pre = df.select(*cols)
    x = [F.col(f"_x{k}") for k in range(p)]
    named = [("n", None, None, None, F.count(F.lit(1)).cast("double"))]
    if gram:
        for i in range(p):
            for j in range(i + 1):
                named.append(("gram", None, i, j, F.sum(x[i] * x[j])))
    for m, t in enumerate(taus):
        r_raw = F.col(f"_r{m}")
        zero = F.abs(r_raw) < F.lit(SNAP) * (F.lit(1.0) + F.abs(F.col("_y")))
        neg = (~zero & (r_raw < 0)).cast("double")
        side = (zero | (r_raw < 0)).cast("double") if ties == "below" else neg
        weight = F.lit(t) - side
        for i in range(p):
            named.append(("score", t, i, None, F.sum(x[i] * weight)))
        if h_cols is not None:
            z = r_raw / F.col(f"_h{m}")
            named.append(("kernel_sum", t, None, None, F.sum(F.exp(F.lit(-0.5) * z * z)) * F.lit(_INV_SQRT_2PI)))
        named.append(("loss", t, None, None, F.sum(r_raw * (F.lit(t) - (r_raw < 0).cast("double")))))
        named.append(("below", t, None, None, F.sum(neg)))
        named.append(("at_or_below", t, None, None, F.sum((zero | (r_raw < 0)).cast("double"))))
    aggs = [expr.cast("double").alias(f"_s{k}") for k, (_, _, _, _, expr) in enumerate(named)]
    wide = pre.groupBy(*by).agg(*aggs)

    def lit_or_null(v, kind):
        return F.lit(v).cast(kind) if v is not None else F.lit(None).cast(kind)

    structs = F.array(
        *[
            F.struct(
                F.lit(q).alias("quantity"), lit_or_null(t, "double").alias("tau"),
                lit_or_null(i, "int").alias("i"), lit_or_null(j, "int").alias("j"),
                F.col(f"_s{k}").alias("value"),
            )
            for k, (q, t, i, j, _) in enumerate(named)
        ]
    )
    return wide.select(*by, F.inline(structs))


def _batch_sums(X, y, taus, betas, hs, gram, ties="above"):
    """Partial sums of one block of rows, as (quantity, tau, i, j, value) tuples."""
    out = [("n", None, None, None, float(len(y)))]
    p = X.shape[1]
    if gram:
        G = X.T @ X
        ii, jj = np.tril_indices(p)
        out += [("gram", None, int(a), int(b), float(v)) for a, b, v in zip(ii, jj, G[ii, jj])]
    for t in taus:
        r_raw = y - X @ betas[t]
        r = np.where(np.abs(r_raw) < SNAP * (1.0 + np.abs(y)), 0.0, r_raw)
        w = t - ((r <= 0) if ties == "below" else (r < 0))
        s = X.T @ w
        out += [("score", t, int(i), None, float(v)) for i, v in enumerate(s)]
        if hs is not None:
            z = r_raw / hs[t]
            out.append(("kernel_sum", t, None, None, float(np.exp(-0.5 * z * z).sum() * _INV_SQRT_2PI)))
        out.append(("loss", t, None, None, float((r_raw * (t - (r_raw < 0))).sum())))
        out.append(("below", t, None, None, float((r < 0).sum())))
        out.append(("at_or_below", t, None, None, float((r <= 0).sum())))
    return out


def _arrow(df, p, taus, betas, hs, by, gram, ties="above"):
    schema = _long_schema(df, by)
    by = list(by)

    def fold(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tbl = pa.Table.from_batches([batch])
            X = np.asarray(tbl.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False),
                           dtype=float).reshape(-1, p)
            y = np.asarray(tbl.column("y").to_numpy(zero_copy_only=False), dtype=float)
            if by:
                keys = list(zip(*[tbl.column(c).to_pylist() for c in by]))
                groups: dict = {}
                for idx, key in enumerate(keys):
                    groups.setdefault(key, []).append(idx)
                items = [(key, np.asarray(ix)) for key, ix in groups.items()]
            else:
                items = [((), None)]
            for key, ix in items:
                Xg, yg = (X, y) if ix is None else (X[ix], y[ix])
                for q, t, i, j, v in _batch_sums(Xg, yg, taus, betas, hs, gram, ties):
                    k = (key, q, t, i, j)
                    acc[k] = acc.get(k, 0.0) + v
        if not acc:
            return
        cols = {c: [] for c in schema.names}
        for (key, q, t, i, j), v in acc.items():
            for c, kv in zip(by, key):
                cols[c].append(kv)
            cols["quantity"].append(q)
            cols["tau"].append(t)
            cols["i"].append(i)
            cols["j"].append(j)
            cols["value"].append(v)
        yield pa.RecordBatch.from_pydict(cols, schema=pa.schema(
            [pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields]))

    partial = df.select(*by, "y", "x").mapInArrow(fold, schema)
    return partial.groupBy(*by, "quantity", "tau", "i", "j").agg(F.sum("value").alias("value"))


def _arrow_type(t):
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    raise TypeError(f"unsupported group key type {t}")


# ---------------------------------------------------------------- small-side maths

def unpack(rows, p: int, taus) -> dict:
    """Turn collected long sums (one group) into NumPy arrays keyed by quantity and tau."""
    G = np.zeros((p, p))
    out = {"n": 0.0, "gram": G, "score": {}, "kernel_sum": {}, "loss": {}, "below": {}, "at_or_below": {}}
    for r in rows:
        q, t, i, j, v = r["quantity"], r["tau"], r["i"], r["j"], r["value"]
        if q == "n":
            out["n"] = v
        elif q == "gram":
            G[int(i), int(j)] = v
            G[int(j), int(i)] = v
        elif q == "score":
            out["score"].setdefault(float(t), np.zeros(p))[int(i)] = v
        else:
            out[q][float(t)] = v
    return out
