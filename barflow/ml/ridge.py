"""Standardised ridge regression and error metrics for many groups at once.

Used where one model per symbol or per retraining cutoff is needed: each
group gets its own scaler (training mean and sample deviation per feature)
and its own ridge fit, all from one grouped aggregation.

The fit matches MLlib's ``LinearRegression`` with ``standardization=True``,
``elasticNetParam=0`` and the normal-equation solver, applied to standardised
inputs ``z``: with ``m`` training rows, ``w`` and ``b`` minimise

    (1/(2m)) * sum (y - b - w.z)^2 + (lam / (2 * sd_y)) * sum_j (sd_j * w_j)^2

with population deviations ``sd``; ``w_j = 0`` where ``sd_j = 0``.  Since
``z_j = (x_j - m_j) / s_j``, the co-moments of ``z`` follow from those of the
raw ``x`` (Spark's stable ``covar_pop`` / ``var_pop``), so one pass over the
training rows suffices.  The small per-group systems (one row per group) are
solved with NumPy inside ``applyInPandas``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The per-group solver runs in Python workers; ship this module's code with
# the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REG_PARAM = 0.01


def moments(train: DataFrame, keys: Sequence[str], width: int, x: str, y: str) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"),
        F.var_pop(y).alias("vy"),
    ]
    for j in range(width):
        xj = F.col(x)[j]
        aggs += [
            F.avg(xj).alias(f"mx{j}"),
            F.stddev_samp(xj).alias(f"sx{j}"),
            F.covar_pop(xj, F.col(y)).alias(f"cy{j}"),
        ]
        for l in range(j, width):
            aggs.append(F.covar_pop(xj, F.col(x)[l]).alias(f"c{j}_{l}"))
    return train.groupBy(*keys).agg(*aggs)


def _num(v) -> float:
    return float("nan") if v is None or pd.isna(v) else float(v)


def solve_standardised_ridge(row, width: int, reg: float) -> dict:
    """Scaler and ridge coefficients of one group from its raw co-moments."""
    n = int(row["n"])
    means = np.array([_num(row[f"mx{j}"]) for j in range(width)])
    sample_sd = np.array([_num(row[f"sx{j}"]) for j in range(width)])
    scale = np.where(np.isfinite(sample_sd) & (sample_sd > 0), sample_sd, 0.0)
    live = scale > 0
    cov_x = np.zeros((width, width))
    for j in range(width):
        for l in range(j, width):
            cov_x[j, l] = cov_x[l, j] = _num(row[f"c{j}_{l}"])
    cy = np.array([_num(row[f"cy{j}"]) for j in range(width)])
    my = _num(row["my"])
    sd_y = float(np.sqrt(max(_num(row["vy"]), 0.0))) if np.isfinite(_num(row["vy"])) else 0.0
    w = np.zeros(width)
    idx = np.where(live)[0]
    if sd_y > 0 and idx.size:
        s = scale[idx]
        cov_z = cov_x[np.ix_(idx, idx)] / np.outer(s, s)
        cz_y = cy[idx] / s
        var_z = np.diag(cov_z)
        keep = var_z > 0
        if keep.any():
            sub = cov_z[np.ix_(keep, keep)]
            w_sub = np.linalg.solve(sub + (reg / sd_y) * np.diag(np.diag(sub)), cz_y[keep])
            w[idx[keep]] = w_sub
    # Standardised training inputs have mean 0, so the intercept is the label mean.
    return {
        "train_rows": n,
        "means": np.nan_to_num(means).tolist(),
        "scales": scale.tolist(),
        "intercept": my,
        "coefficients": w.tolist(),
    }


MODEL_COLUMNS = "train_rows bigint, means array<double>, scales array<double>, intercept double, coefficients array<double>"


def running_moments(parts: pd.DataFrame, width: int) -> list[dict]:
    """Co-moments of the first part, the first two parts and so on, merged from those of each part alone."""
    n, mean, cov = 0, np.zeros(width + 1), np.zeros((width + 1, width + 1))
    out = []
    for row in parts.to_dict("records"):
        own_mean = np.array([*[row[f"mx{j}"] for j in range(width)], row["my"]])
        own_cov = np.zeros_like(cov)
        own_cov[width, width] = row["vy"]
        for j in range(width):
            own_cov[j, width] = own_cov[width, j] = row[f"cy{j}"]
            for l in range(j, width):
                own_cov[j, l] = own_cov[l, j] = row[f"c{j}_{l}"]
        total = n + row["n"]
        gap = own_mean - (mean if n else own_mean)
        # Means of a constant column differ by rounding alone, which must not count as variance.
        gap[np.abs(gap) <= 1e-12 * np.abs(own_mean)] = 0
        cov = (n * cov + row["n"] * own_cov) / total + np.outer(gap, gap) * n * row["n"] / total**2
        mean, n = own_mean - gap * n / total, total
        merged = {"n": n, "my": mean[width], "vy": cov[width, width]}
        for j in range(width):
            sample_var = cov[j, j] * n / (n - 1) if n > 1 else float("nan")
            merged |= {f"mx{j}": mean[j], f"sx{j}": np.sqrt(sample_var), f"cy{j}": cov[j, width]}
            merged |= {f"c{j}_{l}": cov[j, l] for l in range(j, width)}
        out.append(merged)
    return out


def fit_grouped_ridge(
    train: DataFrame,
    keys: Sequence[str],
    width: int,
    x: str = "features",
    y: str = "label",
    reg: float = REG_PARAM,
) -> DataFrame:
    """One standardised ridge model per key: ``keys`` plus :data:`MODEL_COLUMNS`."""
    keys = list(keys)
    sums = moments(train, keys, width, x, y)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sums.schema.fields if f.name in keys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            out.append({**{k: r[k] for k in keys}, **solve_standardised_ridge(r, width, reg)})
        return pd.DataFrame(out, columns=[*keys, "train_rows", "means", "scales", "intercept", "coefficients"])

    return sums.groupBy(*keys).applyInPandas(solve, schema=f"{key_schema}, {MODEL_COLUMNS}")


def standardise(means: str = "means", scales: str = "scales", x: str = "features") -> Column:
    """``(x - m) / s`` per position; 0 where ``s`` is 0."""
    return F.zip_with(
        F.zip_with(F.col(x), F.col(means), lambda v, m: v - m),
        F.col(scales),
        lambda d, s: F.when(s > 0, d / s).otherwise(F.lit(0.0)),
    )


def linear_prediction(coefficients: str = "coefficients", intercept: str = "intercept", x: str = "features_scaled") -> Column:
    """``b + w . x`` evaluated JVM-side on array columns."""
    products = F.zip_with(F.col(coefficients), F.col(x), lambda w, v: w * v)
    return F.col(intercept) + F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def grouped_predictions(rows: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each key scored with that key's model (``features_scaled`` and ``prediction`` added)."""
    joined = rows.join(models.select(*keys, "means", "scales", "intercept", "coefficients"), list(keys))
    scored = joined.withColumn("features_scaled", standardise()).withColumn("prediction", linear_prediction())
    return scored.drop("means", "scales", "intercept", "coefficients")


def regression_metrics(predictions: DataFrame, keys: Sequence[str] = (), p: str = "prediction", y: str = "label") -> DataFrame:
    """Per key: rows, RMSE, MAE and R2 against the mean of the evaluated rows.

    R2 is NULL when the labels do not vary.
    """
    err = F.col(p) - F.col(y)
    agg = predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(err * err).alias("__mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("__sse"),
        F.var_pop(y).alias("__vy"),
    )
    return agg.select(
        *keys,
        "rows",
        F.sqrt("__mse").alias("rmse"),
        "mae",
        F.when(F.col("__vy") > 0, 1 - F.col("__sse") / (F.col("__vy") * F.col("rows"))).alias("r2"),
    )
