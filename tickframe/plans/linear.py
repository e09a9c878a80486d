"""Linear models per instrument from distributed sufficient statistics.

One pass over the rows gives each group's means and centred cross products.  The models
are then solved on the executors, one group at a time: OLS (minimum-norm pseudo-inverse),
ridge (closed form) and lasso (the solution path on the Gram matrix, then the exact
minimiser on its active set).  R² of further rows also follows from their cross products.
Scoring rows is a broadcast join of the per-instrument coefficients, so neither rows nor
matrices reach the driver.

Because features are centred on the training mean, the intercept of every
model is the training mean of the label, and it is not penalised.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.features import manifest_position
from tickframe.functions.moments import Moments, column_moments, moments, per_group
from tickframe.plans.validation import direction_accuracy, regression_metrics
from tickframe.schema import FEATURE_GROUPS, FEATURES, LABELS
from tickframe.sources.tables import stored

TARGET = "return_200ms"
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 1e-6
LASSO_MAX_SWEEPS = 20000


@dataclass
class GroupStats:
    """Training rows of one group with standardised features."""

    n: int
    mean: np.ndarray
    scale: np.ndarray
    gram: np.ndarray            # Z'Z, p x p
    zy: np.ndarray              # Z'(y - ybar), p x L
    syy: np.ndarray             # sum (y - ybar)^2, L
    ybar: np.ndarray            # L


def scaler_stats(train: DataFrame, by: Sequence[str], features: Sequence[str],
                 labels: Sequence[str]) -> DataFrame:
    """Per group: row count, and mean and population std of every feature and label."""
    return column_moments(train, by, list(features) + list(labels))


def standardized(m: Moments, p: int) -> GroupStats:
    """Statistics of ``p`` features, scaled by their population std, and the labels after them."""
    std = np.sqrt(np.diag(m.cross)[:p] / m.n)
    scale = np.where(std == 0, 1.0, std)
    on = (std != 0).astype(float)
    return GroupStats(m.n, m.mean[:p], scale, m.cross[:p, :p] / np.outer(scale, scale) * np.outer(on, on),
                      m.cross[:p, p:] / scale[:, None] * on[:, None], np.diag(m.cross)[p:], m.mean[p:])


def r2_of(m: Moments, s: GroupStats, w: np.ndarray, label: int = 0) -> float:
    """R² of the model with standardised coefficients ``w`` on the rows that ``m`` sums up.

    As for scored rows: about the rows' own mean; 1 or 0 for a constant label.
    """
    p = len(w)
    v = w / s.scale
    y = p + label
    off = (m.mean[y] - s.ybar[label]) - v @ (m.mean[:p] - s.mean)
    sse = max(m.cross[y, y] - 2.0 * v @ m.cross[:p, y] + v @ m.cross[:p, :p] @ v, 0.0) + m.n * off * off
    sst = m.cross[y, y]
    return float(1.0 - sse / sst) if sst > 0 else float(sse == 0)


def solve_ols(g: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Minimum-norm least squares from the Gram matrix (pseudo-inverse by eigh)."""
    vals, vecs = np.linalg.eigh(g)
    tol = max(vals.max(initial=0.0), 0.0) * 1e-12
    inv = np.where(vals > tol, 1.0 / np.where(vals > tol, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ c))


def solve_ridge(g: np.ndarray, c: np.ndarray, alpha: float = RIDGE_ALPHA) -> np.ndarray:
    """Minimiser of ``SSE + alpha * |w|^2``."""
    return np.linalg.solve(g + alpha * np.eye(g.shape[0]), c)


def lasso_objective(g, c, syy, n, alpha, w) -> float:
    return float((syy - 2.0 * c @ w + w @ g @ w) / (2.0 * n) + alpha * np.abs(w).sum())


def _lasso_cd(g, c, lam, w, max_sweeps, tol):
    """Cyclic coordinate descent from ``w``; stops when no coordinate moves by ``tol``."""
    p = g.shape[0]
    grad = c - g @ w
    diag = np.diag(g)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = grad[j] + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - lam, 0.0) / diag[j]
            d = new - w[j]
            if d != 0.0:
                grad -= g[:, j] * d
                w[j] = new
                biggest = max(biggest, abs(d) * diag[j])
        if biggest <= tol:
            break
    return w


def _lasso_polish(g, c, lam, w):
    """Exact minimiser on ``w``'s active set and signs, if it satisfies the optimality conditions."""
    active = np.flatnonzero(w != 0)
    signs = np.sign(w[active])
    out = np.zeros_like(w)
    if active.size:
        try:
            out[active] = np.linalg.solve(g[np.ix_(active, active)], c[active] - lam * signs)
        except np.linalg.LinAlgError:
            return None
        if np.any(np.sign(out[active]) != signs):
            return None
    grad = c - g @ out
    inactive = np.setdiff1d(np.arange(len(w)), active)
    if inactive.size and np.any(np.abs(grad[inactive]) > lam * (1 + 1e-9)):
        return None
    return out


def _lasso_homotopy(g, c, lam_target, max_steps=None):
    """Follow the lasso solution path from ``w = 0`` down to penalty ``lam_target``.

    On the active set the gradient equals ``lam * sign``; between events the
    coefficients move linearly.  An event is a feature joining (its gradient
    reaches the penalty) or an active coefficient reaching zero.
    """
    p = len(c)
    max_steps = max_steps or 8 * p + 8
    w = np.zeros(p)
    r = c.copy()
    lam = float(np.abs(r).max(initial=0.0))
    if lam <= lam_target:
        return w
    active = [int(np.argmax(np.abs(r)))]
    for _ in range(max_steps):
        a_idx = np.array(active)
        s = np.sign(r[a_idx])
        d = np.linalg.lstsq(g[np.ix_(a_idx, a_idx)], s, rcond=None)[0]
        slope = g[:, a_idx] @ d
        step, event = lam - lam_target, None
        inactive = np.ones(p, bool)
        inactive[a_idx] = False
        for j in np.flatnonzero(inactive):
            for num, den in ((lam - r[j], 1 - slope[j]), (lam + r[j], 1 + slope[j])):
                if den > 1e-12 and 1e-18 < num / den < step:
                    step, event = num / den, ("add", int(j))
        for i, j in enumerate(a_idx):
            if d[i] != 0 and 1e-18 < -w[j] / d[i] < step:
                step, event = -w[j] / d[i], ("drop", int(j))
        w[a_idx] += step * d
        lam -= step
        r = c - g @ w
        if event is None:
            break
        if event[0] == "add":
            active.append(event[1])
        else:
            active.remove(event[1])
            w[event[1]] = 0.0
    return w


def solve_lasso(g: np.ndarray, c: np.ndarray, syy: float, n: int, alpha: float = LASSO_ALPHA,
                max_sweeps: int = LASSO_MAX_SWEEPS) -> np.ndarray:
    """Minimiser of ``SSE / (2n) + alpha * |w|_1``.

    The solution path gives the active set and signs; a few coordinate-descent
    sweeps clean up rounding, and the exact minimiser on the active set is
    accepted when the optimality conditions hold.  Otherwise descent runs to
    a tight tolerance.
    """
    c = c.astype(float)
    lam = n * alpha
    scale = max(float(np.abs(c).max(initial=0.0)), 1e-300)
    w = _lasso_homotopy(g, c, lam)
    for sweeps, tol in ((200, 1e-12), (max_sweeps, 1e-13)):
        w = _lasso_cd(g, c, lam, w, sweeps, tol * scale)
        exact = _lasso_polish(g, c, lam, w)
        if exact is not None:
            return exact
    return w


def solve(model: str, s: GroupStats, label: int = 0) -> np.ndarray:
    """Standardised coefficients of one model; NaN where a feature is infinite somewhere."""
    g, c = s.gram, s.zy[:, label]
    if not (np.isfinite(g).all() and np.isfinite(c).all()):
        return np.full(len(c), np.nan)
    if model == "ols":
        return solve_ols(g, c)
    if model == "ridge":
        return solve_ridge(g, c)
    if model == "lasso":
        return solve_lasso(g, c, s.syy[label], s.n)
    raise ValueError(model)


def coefficient_schema(features: Sequence[str] = FEATURES) -> str:
    """Columns of a fitted model: intercept, coefficients, and the scaler's means and scales."""
    return "_b0 double, " + ", ".join(f"`_{k}_{c}` double" for k in ("w", "mu", "sc") for c in features)


def fit_linear(train: DataFrame, by: Sequence[str], models: Sequence[str] = ("ols",),
               features: Sequence[str] = FEATURES, label: str = TARGET) -> DataFrame:
    """Fit each model per group: one row (*by, model, n_train, objective, secs, coefficients).

    ``objective`` is what the lasso minimises, NULL for other models.  The rows are stored
    once, so whoever reads them again gets the same fit.
    """
    p = len(features)

    def fit(found: dict) -> Iterator[tuple]:
        s = standardized(found[None], p)
        for m in models:
            t = time.perf_counter()
            w = solve(m, s)
            objective = lasso_objective(s.gram, s.zy[:, 0], s.syy[0], s.n, LASSO_ALPHA, w) if m == "lasso" else None
            yield (m, s.n, objective, time.perf_counter() - t, float(s.ybar[0]), *w.tolist(), *s.mean.tolist(),
                   *s.scale.tolist())

    parts = moments(train, by, [*features, label])
    schema = "model string, n_train long, objective double, secs double, " + coefficient_schema(features)
    return stored(per_group(parts, by, None, schema, fit), "linear_models")


def long_coefficients(coefs: DataFrame, by: Sequence[str],
                      features: Sequence[str] = FEATURES) -> DataFrame:
    """``(*by, term, coefficient)`` with the intercept first."""
    terms = F.explode(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("_b0").alias("coefficient")),
        *[F.struct(F.lit(c).alias("term"), F.col(f"_w_{c}").alias("coefficient")) for c in features]))
    return coefs.select(*by, terms.alias("_t")).select(*by, "_t.term", "_t.coefficient")


def score(df: DataFrame, coefs: DataFrame, by: Sequence[str], features: Sequence[str] = FEATURES,
          out: str = "p", carry: Sequence[str] = ()) -> DataFrame:
    """``p = b + sum w_f (f - mean_f) / scale_f`` with the group's own coefficients.

    ``carry`` names columns of ``coefs`` kept on the scored rows: with several
    coefficient rows per group (one per model, say), each row is scored once
    per model in a single pass.
    """
    expr = F.col("_b0")
    for c in features:
        expr = expr + F.col(f"_w_{c}") * (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sc_{c}")
    coefs = coefs.select(*by, *carry, *[c for c in coefs.columns if c.startswith("_")])
    keep = [c for c in coefs.columns if c not in by and c not in carry]
    return df.join(F.broadcast(coefs), list(by)).withColumn(out, expr).drop(*keep)


def standardize_table(scaler: DataFrame, by: Sequence[str],
                      features: Sequence[str] = FEATURES) -> DataFrame:
    """Long form ``(*by, feature, mean, scale)``; scale 1 where the std is 0."""
    items = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"_m_{c}").alias("mean"),
                 F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}")).alias("scale"))
        for c in features]))
    return scaler.select(*by, items.alias("_f")).select(*by, "_f.feature", "_f.mean", "_f.scale")


def importance(coef_long: DataFrame, top_n: int = 10, by: Sequence[str] = ("instrument_id",)
               ) -> DataFrame:
    """Features by absolute coefficient, ties by manifest position, first ``top_n``."""
    pos = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.lit(manifest_position(c)))])
    d = coef_long.filter(F.col("term") != "intercept").withColumn("importance", F.abs("coefficient"))
    w = Window.partitionBy(*by).orderBy(F.col("importance").desc(), pos[F.col("term")].asc())
    return (d.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= top_n)
            .select(*by, "rank", F.col("term").alias("feature"), "importance"))


def split_fit_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Regression and direction metrics of ``(y, p)`` per ``by``."""
    reg = regression_metrics(scored, by)
    acc = direction_accuracy(scored, by).select(
        *by, F.col("acc_all").alias("direction_acc_all"),
        F.col("acc_nonzero").alias("direction_acc_nonzero"))
    return reg.join(acc, list(by))


def horizon_r2(split: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Train and test R² of a ridge fit per instrument and label, from one pass over split rows."""
    def fit(found: dict[str, Moments]) -> Iterator[tuple]:
        if "train" in found:
            s, test = standardized(found["train"], len(FEATURES)), found.get("test")
            for k, label in enumerate(labels):
                w = solve("ridge", s, k)
                yield (label, s.n, test.n if test else None, r2_of(found["train"], s, w, k),
                       r2_of(test, s, w, k) if test else None)

    parts = moments(split, ["instrument_id", "split"], [*FEATURES, *labels])
    return per_group(parts, ["instrument_id"], "split",
                     "label string, n_train long, n_test long, train_r2 double, test_r2 double", fit)


def walk_forward_r2(blocks: DataFrame, k: int = 3) -> DataFrame:
    """Least squares on all blocks before each fold's own; R² on that one.

    ``block`` numbers each instrument's stretches of time from 0; fold ``i`` validates
    block ``i + 1``.  Every row is read once: sums of blocks add up to those of folds.
    """
    def fit(found: dict[int, Moments]) -> Iterator[tuple]:
        past, rows = None, []
        for i in range(k):
            if i in found:
                past = past.merge(found[i]) if past else found[i]
            if past and i + 1 in found:
                s = standardized(past, len(FEATURES))
                rows.append((i, past.n, found[i + 1].n, r2_of(found[i + 1], s, solve("ols", s))))
        if rows:
            r2 = np.array([r[3] for r in rows])
            yield from ((*r, float(r2.mean()), float(r2.std())) for r in rows)

    parts = moments(blocks, ["instrument_id", "block"], [*FEATURES, TARGET])
    return per_group(parts, ["instrument_id"], "block",
                     "fold long, n_train long, n_val long, r2 double, mean_r2 double, std_r2 double", fit)


def feature_ablation(split: DataFrame) -> DataFrame:
    """Test R² of the ridge model without each feature and each feature group.

    All refits of an instrument use parts of the same two matrices, one of its training
    and one of its test rows.  ``r2_loss`` is what the full model has more.
    """
    drops = {"none": [], **FEATURE_GROUPS, **{f: [f] for f in FEATURES}}

    def refit(found: dict[str, Moments]) -> Iterator[tuple]:
        if len(found) < 2:
            return
        full = None
        for name, dropped in drops.items():
            kept = [i for i, f in enumerate(FEATURES) if f not in dropped]
            at = np.array([*kept, len(FEATURES)])
            train, test = (Moments(m.n, m.mean[at], m.cross[np.ix_(at, at)]) for m in (found["train"], found["test"]))
            s = standardized(train, len(kept))
            r2 = r2_of(test, s, solve("ridge", s))
            full = r2 if full is None else full
            yield name, len(kept), r2, full - r2

    parts = moments(split, ["instrument_id", "split"], [*FEATURES, TARGET])
    return per_group(parts, ["instrument_id"], "split",
                     "dropped string, n_features long, test_r2 double, r2_loss double", refit)
