"""Cox proportional-hazards fit by Newton-Raphson, each step a Spark job.

The model rows are first collapsed to one row per distinct (time, event,
covariates) with a count, and that table is checkpointed to the shared folder.
A Newton step then runs one ``mapInPandas`` pass that turns each Arrow batch
into per-time partial sums (of ``r``, ``r x`` and ``r x x'`` over all rows and
over events, with ``r = exp((x - mean) . b)``), each sum one weighted
``bincount`` over the batch, so the cost is linear in the patterns whatever
the number of distinct times. A task merges its batches per time before
sending. The pattern table is small by construction and is coalesced to one
task per ``PATTERNS_PER_TASK`` patterns, so the driver receives at most
tasks x times partial vectors and adds them. The driver forms the risk sets
by a reverse running sum over the distinct times and applies Efron's (or
Breslow's) handling of tied events in closed form, so its work depends on the
number of distinct times and not on the number of events.

Convergence follows the usual rule: start at zero, halve a step that lowers
the log partial likelihood, and stop when its relative change is at most
1e-9, or when no step raises it.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Generator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewise.session import materialize
from carewise.survival.design import DesignSpec

# Covariate patterns per task in a Newton step; each task returns one partial sum per time.
PATTERNS_PER_TASK = 200_000
# Terms of a sum over tied events that are added one by one; a series gives the rest to about 12 digits.
TIE_HEAD = 16


@dataclass
class TimeSums:
    """Per distinct time (ascending): risk-set and event sums at one coefficient vector."""

    time: np.ndarray
    n_all: np.ndarray
    d: np.ndarray
    s0: np.ndarray
    s1: np.ndarray
    s2: np.ndarray
    d0: np.ndarray
    d1: np.ndarray
    d2: np.ndarray
    dx: np.ndarray
    deta: np.ndarray

    def risk_sets(self):
        """Sums over rows with time >= t, by a reverse running sum."""
        rev = slice(None, None, -1)
        return (
            np.cumsum(self.s0[rev])[rev],
            np.cumsum(self.s1[rev], axis=0)[rev],
            np.cumsum(self.s2[rev], axis=0)[rev],
        )


@dataclass
class CoxFit:
    """A fitted model; ``collapsed`` is the checkpointed pattern table it was fitted on."""

    spec: DesignSpec
    ties: str
    beta: np.ndarray
    info: np.ndarray
    cov: np.ndarray
    means: np.ndarray
    loglik_null: float
    loglik: float
    score_test: float
    iterations: int
    converged: bool
    singular: bool
    n: int
    n_event: int
    sums: TimeSums
    collapsed: DataFrame
    notes: list[str] = field(default_factory=list)
    cache: dict = field(default_factory=dict)

    def release(self) -> None:
        """Drop the cached pattern tables; the fit's numbers stay usable, its Spark-backed helpers re-read them."""
        for df in self.cache.get("persisted", []):
            df.unpersist()

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    def baseline_hazard_steps(self) -> tuple[np.ndarray, np.ndarray]:
        """(event times, hazard increments) of the baseline at centred covariates, by the fit's tie method."""
        keep = self.sums.d > 0
        return self.sums.time[keep], tie_sums(self.sums, self.ties).inv


@dataclass
class TieSums:
    """Sums over the tied events of each event time, with ``a`` the risk that remains and ``f`` the tie fraction."""

    ln_a: np.ndarray
    inv: np.ndarray  # 1 / a
    f_inv: np.ndarray  # f / a
    inv2: np.ndarray  # 1 / a^2
    f_inv2: np.ndarray  # f / a^2
    ff_inv2: np.ndarray  # f^2 / a^2


def tie_sums(sums: TimeSums, ties: str) -> TieSums:
    """Efron: ``a = s0 - f d0`` for ``f = 0, 1/d, ..., (d-1)/d``. Breslow: ``a = s0`` for all ``d`` events.

    In units of ``d0 / d``, Efron's ``a`` run from ``z = s0 d / d0`` down in
    steps of one, so the sums of their logarithms and inverse powers follow from
    the Euler-Maclaurin formula, once the smallest ones are added singly.
    """
    keep = sums.d > 0
    s0, d = sums.risk_sets()[0][keep], np.round(sums.d[keep])
    if ties != "efron":
        none = np.zeros(len(d))
        return TieSums(d * np.log(s0), d / s0, none, d / s0**2, none, none)
    unit = np.clip(sums.d0[keep], s0 * 1e-100, s0) / d
    z = s0 / unit
    lowest = np.maximum(z - d + 1.0, 1.0)
    logs, inverse, squares = np.zeros(len(d)), np.zeros(len(d)), np.zeros(len(d))
    for i in range(TIE_HEAD):
        x, here = lowest + i, i < d
        logs += np.where(here, np.log(x), 0.0)
        inverse += np.where(here, 1.0 / x, 0.0)
        squares += np.where(here, 1.0 / x**2, 0.0)
    more = d > TIE_HEAD
    a, length = lowest[more] + TIE_HEAD, d[more] - TIE_HEAD - 1.0
    b = a + length
    grown = np.log1p(length / a)

    def ends(power, first, third, fifth):
        """Correction from the odd derivatives, each its factor over a power of x."""
        return (
            first * (b**-power - a**-power) / 12.0
            - third * (b ** -(power + 2) - a ** -(power + 2)) / 720.0
            + fifth * (b ** -(power + 4) - a ** -(power + 4)) / 30240.0
        )

    logs[more] += length * (np.log(a) - 1.0) + b * grown + (np.log(a) + np.log(b)) / 2.0 + ends(1.0, 1.0, 2.0, 24.0)
    inverse[more] += grown + (1.0 / a + 1.0 / b) / 2.0 + ends(2.0, -1.0, -6.0, -120.0)
    squares[more] += length / (a * b) + (a**-2.0 + b**-2.0) / 2.0 + ends(3.0, -2.0, -24.0, -720.0)
    return TieSums(
        ln_a=logs + d * np.log(unit),
        inv=inverse / unit,
        f_inv=(z * inverse - d) / (d * unit),
        inv2=squares / unit**2,
        f_inv2=(z * squares - inverse) / (d * unit**2),
        ff_inv2=(z * z * squares - 2.0 * z * inverse + d) / (d * unit) ** 2,
    )


def collapse(rows: DataFrame, covariates: list[str], time: str, event: str) -> DataFrame:
    """Distinct (time, event, covariates) with their row count ``w``.

    Partial aggregation makes this a cheap shuffle: its size is bounded by the
    number of covariate patterns, not by the number of rows.
    """
    return rows.groupBy(
        F.col(time).cast("double").alias("time"), F.col(event).cast("int").alias("event"), *covariates
    ).agg(F.count("*").alias("w"))


def _layout(p: int) -> dict[str, slice]:
    sizes = [("s0", 1), ("s1", p), ("s2", p * p), ("d", 1), ("d0", 1), ("d1", p), ("d2", p * p),
             ("dx", p), ("deta", 1), ("n_all", 1)]
    out, start = {}, 0
    for name, size in sizes:
        out[name] = slice(start, start + size)
        start += size
    out["_size"] = slice(start, start)
    return out


def time_sums(collapsed: DataFrame, beta: np.ndarray, means: np.ndarray) -> TimeSums:
    """One Spark job: per-time sums at ``beta`` (covariates centred at ``means``)."""
    return model_sums(collapsed.withColumn("_model", F.lit(0)), {0: beta}, np.array([means], np.float64))[0]


def model_sums(patterns: DataFrame, betas: dict[int, np.ndarray], means: np.ndarray) -> dict[int, TimeSums]:
    """One Spark job for several models: the per-time sums of each at its own coefficients."""
    p = means.shape[1]
    keys, mat = _merged(_task_sums(patterns, betas, means).toPandas(), p)
    return {model: _as_sums(keys[keys[:, 0] == model, 1], mat[keys[:, 0] == model], p) for model in betas}


def model_likelihoods(
    patterns: DataFrame, betas: dict[int, np.ndarray], means: np.ndarray, ties: str
) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """One Spark job for several models: the ``likelihood`` of each at its own coefficients.

    The per-time sums are brought together per model by Spark, so the driver
    gets one likelihood, score and information matrix per model, however many
    times and tasks there are.
    """
    p = means.shape[1]

    def of_model(pdf):
        keys, mat = _merged(pdf, p)
        loglik, score, info = likelihood(_as_sums(keys[:, 1], mat, p), ties)
        return pd.DataFrame({"model": pdf["model"].iloc[:1], "found": [np.concatenate([[loglik], score, info.ravel()]).tobytes()]})

    found = _task_sums(patterns, betas, means).groupBy("model").applyInPandas(of_model, "model int, found binary")
    out = {}
    for row in found.collect():
        values = np.frombuffer(row["found"], np.float64)
        out[row["model"]] = float(values[0]), values[1 : p + 1], values[p + 1 :].reshape(p, p)
    return out


def _merged(partials: pd.DataFrame, p: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (model, time) of the tasks' sums, in order, and the total for each."""
    size = _layout(p)["_size"].start
    sent = np.frombuffer(b"".join(partials["sums"]), np.float64).reshape(len(partials), size)
    keys, inverse = _distinct(partials["model"].to_numpy(np.int64), partials["time"].to_numpy(np.float64))
    mat = np.zeros((len(keys), size))
    np.add.at(mat, inverse, sent)
    return keys, mat


def _task_sums(patterns: DataFrame, betas: dict[int, np.ndarray], means: np.ndarray) -> DataFrame:
    """Each task's sums per model and time, with every model at its own coefficients.

    ``_model`` numbers the model that a pattern belongs to. All models have the
    same number of terms; ``means`` has a row for each, and those without
    coefficients in ``betas`` are left out.
    """
    p = means.shape[1]
    lay = _layout(p)
    size = lay["_size"].start
    m = np.asarray(means, dtype=np.float64)
    b = np.zeros_like(m)
    for model, beta in betas.items():
        b[model] = beta

    pairs = [(j, k) for j in range(p) for k in range(j, p)]
    at = {name: lay[name].start for name in lay}

    def batch_sums(pdf):
        """Sorted distinct (model, time) of one Arrow batch and their sums, each a weighted count per time.

        Every sum is one ``bincount`` over the batch (per term, and per pair of
        terms for the squares), so the work is linear in the rows however many
        distinct times the batch holds.
        """
        model = pdf["_model"].to_numpy(dtype=np.int64)
        x = np.stack(pdf["_x"].to_numpy()).astype(np.float64) - m[model] if p else np.zeros((len(pdf), 0))
        w = pdf["w"].to_numpy(dtype=np.float64)
        ev = pdf["event"].to_numpy() == 1
        eta = x @ b[0] if len(b) == 1 else np.einsum("ij,ij->i", x, b[model])
        wr = w * np.exp(eta)
        times, inverse = _distinct(model, pdf["time"].to_numpy(dtype=np.float64))
        n = len(times)

        def per_time(values):
            return np.bincount(inverse, weights=values, minlength=n)

        ev_w, ev_wr = np.where(ev, w, 0.0), np.where(ev, wr, 0.0)
        out = np.zeros((n, size))
        out[:, at["s0"]] = per_time(wr)
        out[:, at["n_all"]] = per_time(w)
        out[:, at["d"]] = per_time(ev_w)
        out[:, at["d0"]] = per_time(ev_wr)
        out[:, at["deta"]] = per_time(eta * ev_w)
        for j in range(p):
            out[:, at["s1"] + j] = per_time(x[:, j] * wr)
            out[:, at["d1"] + j] = per_time(x[:, j] * ev_wr)
            out[:, at["dx"] + j] = per_time(x[:, j] * ev_w)
        for j, k in pairs:
            xx = x[:, j] * x[:, k]
            risk, dead = per_time(xx * wr), per_time(xx * ev_wr)
            out[:, at["s2"] + j * p + k] = risk
            out[:, at["s2"] + k * p + j] = risk
            out[:, at["d2"] + j * p + k] = dead
            out[:, at["d2"] + k * p + j] = dead
        return times, out

    def partial_sums(batches):
        # Batches of one task are merged per time before anything is sent, so each
        # task returns one row per distinct time it saw.
        acc_times, acc = np.zeros((0, 2)), np.zeros((0, size))
        for pdf in batches:
            if pdf.empty:
                continue
            times, out = batch_sums(pdf)
            merged_times, inverse = _distinct(*np.concatenate([acc_times, times]).T)
            merged = np.zeros((len(merged_times), size))
            merged[inverse[: len(acc_times)]] += acc
            merged[inverse[len(acc_times):]] += out
            acc_times, acc = merged_times, merged
        if len(acc_times):
            yield pd.DataFrame({"model": acc_times[:, 0].astype(int), "time": acc_times[:, 1], "sums": [row.tobytes() for row in acc]})

    if len(betas) < len(m):
        patterns = patterns.filter(F.col("_model").isin(list(betas)))
    return patterns.select("_model", "time", "event", "w", "_x").mapInPandas(
        partial_sums, "model int, time double, sums binary"
    )


def _distinct(model: np.ndarray, time: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (model, time) rows in order, and the place of each pair among them."""
    models, m = np.unique(model, return_inverse=True)
    times, t = np.unique(time, return_inverse=True)
    keys, inverse = np.unique(m * len(times) + t, return_inverse=True)
    if not len(keys):
        return np.zeros((0, 2)), inverse
    return np.column_stack([models[keys // len(times)], times[keys % len(times)]]).astype(np.float64), inverse


def _as_sums(times: np.ndarray, mat: np.ndarray, p: int) -> TimeSums:
    lay = _layout(p)

    def col(name):
        return mat[:, lay[name]]

    return TimeSums(
        time=times,
        n_all=col("n_all")[:, 0],
        d=col("d")[:, 0],
        s0=col("s0")[:, 0],
        s1=col("s1"),
        s2=col("s2").reshape(-1, p, p),
        d0=col("d0")[:, 0],
        d1=col("d1"),
        d2=col("d2").reshape(-1, p, p),
        dx=col("dx"),
        deta=col("deta")[:, 0],
    )


def event_time_terms(sums: TimeSums, ties: str = "efron"):
    """Per event time (index into ``sums.time``): its log-likelihood, score and information terms.

    The model's totals are the sums of these terms; tests that weight event
    times differently (such as the proportional-hazards check) use them one by one.
    """
    _, s1, s2 = sums.risk_sets()
    tied = tie_sums(sums, ties)
    for i, k in enumerate(np.nonzero(sums.d > 0)[0]):
        S1, D1 = s1[k], sums.d1[k]
        score = sums.dx[k] - (S1 * tied.inv[i] - D1 * tied.f_inv[i])
        info = s2[k] * tied.inv[i] - sums.d2[k] * tied.f_inv[i]
        info = info - (np.outer(S1, S1) * tied.inv2[i] - (np.outer(S1, D1) + np.outer(D1, S1)) * tied.f_inv2[i]
                       + np.outer(D1, D1) * tied.ff_inv2[i])
        yield k, sums.deta[k] - tied.ln_a[i], score, info


def likelihood(sums: TimeSums, ties: str = "efron") -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, score vector and information matrix from per-time sums."""
    p = sums.s1.shape[1]
    loglik, score, info = 0.0, np.zeros(p), np.zeros((p, p))
    for _, ll_k, score_k, info_k in event_time_terms(sums, ties):
        loglik += ll_k
        score += score_k
        info += info_k
    return loglik, score, info


def solve_information(info: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, bool]:
    """Solve ``info @ x = rhs``; flag the information as singular if it is not positive definite."""
    if info.size == 0:
        return np.zeros(0), False
    eig = np.linalg.eigvalsh(info)
    singular = eig[0] <= max(eig[-1], 1.0) * 1e-13
    if singular:
        return np.linalg.lstsq(info, rhs, rcond=None)[0], True
    return np.linalg.solve(info, rhs), False


def fit_cox(rows: DataFrame, spec: DesignSpec, time: str, event: str, ties: str = "efron", eps: float = 1e-9) -> CoxFit:
    """Fit the model to ``rows`` (complete cases) with Efron or Breslow ties."""
    patterns = materialize(collapse(rows, spec.covariates, time, event))
    return fit_patterns(patterns, spec, ties, eps)


@dataclass
class Maximum:
    """Where a model's search for the greatest likelihood ended."""

    beta: np.ndarray
    last_step: np.ndarray
    sums: TimeSums | None  # None if the search was given likelihoods
    loglik_null: float
    loglik: float
    info: np.ndarray
    score_test: float
    iterations: int
    converged: bool
    singular: bool

    def covariance(self) -> np.ndarray:
        """Inverse information; its pseudo-inverse where some terms are not identified."""
        if not len(self.beta):
            return np.zeros((0, 0))
        return np.linalg.pinv(self.info) if self.singular else np.linalg.inv(self.info)


def newton_search(p: int, ties: str, eps: float) -> Generator[np.ndarray, TimeSums | tuple, Maximum]:
    """Newton steps from zero: yields coefficients, takes their per-time sums, and returns the maximum.

    In place of the sums it also takes the ``likelihood`` that follows from them.

    Steps go on until the log-likelihood changes by at most ``eps`` of its
    value, however many that takes, or until no step raises it. The latter
    counts as converged only if the last step promised no more than that.
    """
    beta, last_step = np.zeros(p), np.zeros(p)
    sums = yield beta
    loglik, score, info = sums if isinstance(sums, tuple) else likelihood(sums, ties)
    loglik_null, iterations, converged = loglik, 0, False
    step, singular = solve_information(info, score)
    score_test = float(score @ step)
    while np.isfinite(loglik) and np.all(np.isfinite(info)) and np.all(np.isfinite(score)):
        step, not_positive = solve_information(info, score)
        singular = singular or not_positive
        # Halve a step that lowers the likelihood; one too short to gain anything is not taken.
        candidate, gain = beta + step, abs(float(score @ step))
        converged = gain <= eps * abs(loglik)
        while True:
            c_sums = yield candidate
            c_loglik, c_score, c_info = c_sums if isinstance(c_sums, tuple) else likelihood(c_sums, ties)
            if np.isfinite(c_loglik) and c_loglik >= loglik:
                break
            candidate, gain = (candidate + beta) / 2.0, gain / 2.0
            if gain <= eps * abs(loglik) or np.array_equal(candidate, beta):
                candidate = None
                break
        if candidate is None:
            break
        iterations += 1
        converged = c_loglik - loglik <= eps * abs(loglik)
        beta, last_step, sums = candidate, candidate - beta, c_sums
        loglik, score, info = c_loglik, c_score, c_info
        if converged:
            break
    if p and np.all(np.isfinite(info)):
        eig = np.linalg.eigvalsh(info)
        singular = singular or bool(eig[0] <= max(eig[-1], 1.0) * 1e-13)
    sums = None if isinstance(sums, tuple) else sums
    return Maximum(beta, last_step, sums, loglik_null, loglik, info, score_test, iterations, converged, singular)


def search_maxima(patterns: DataFrame, means: np.ndarray, ties: str, eps: float, keep_sums: bool = True) -> dict[int, Maximum]:
    """Fit the models numbered in ``_model`` together: each round is one Spark job for all that still search.

    Without ``keep_sums``, the per-time sums stay in the tasks and only likelihoods come to the driver.
    """
    searches = {model: newton_search(means.shape[1], ties, eps) for model in range(len(means))}
    wanted = {model: next(search) for model, search in searches.items()}
    found = {}
    while wanted:
        sums = model_sums(patterns, wanted, means) if keep_sums else model_likelihoods(patterns, wanted, means, ties)
        for model in list(wanted):
            try:
                wanted[model] = searches[model].send(sums[model])
            except StopIteration as ended:
                found[model] = ended.value
                del wanted[model]
    return found


def unbounded_terms(patterns: DataFrame, maxima: dict[int, Maximum], spans: np.ndarray) -> dict[int, np.ndarray]:
    """For each model, which terms have no finite estimate because they split the events off perfectly.

    Where the likelihood rises without end, Newton steps keep their length.
    The terms that still move give a direction, one term or several together.
    It is tested on the patterns: if at every event time the failing rows lie
    at least as far along it as everyone at risk, no finite estimate exists.
    ``spans`` holds each term's range per model.
    """
    moving = {m: np.abs(found.last_step) * spans[m] > 0.1 for m, found in maxima.items()}
    suspects = [m for m, terms in moving.items() if terms.any()]
    if suspects:
        directions = F.create_map(
            *(c for m in suspects for c in (F.lit(m), F.lit(np.where(moving[m], maxima[m].last_step, 0.0))))
        )
        along = F.aggregate(
            F.zip_with("_x", directions[F.col("_model")], lambda x, v: x * v), F.lit(0.0), lambda total, v: total + v
        )
        per_time = patterns.filter(F.col("_model").isin(suspects)).groupBy("_model", "time").agg(
            F.max(along).alias("top"), F.min(F.when(F.col("event") == 1, along)).alias("failed")
        )
        at_risk = Window.partitionBy("_model").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, 0)
        # A step moves the rows closest to the failing ones apart by about 1.
        ahead = per_time.select("_model", (F.col("failed") >= F.max("top").over(at_risk) - 0.05).alias("ahead"))
        split = {r[0] for r in ahead.groupBy("_model").agg(F.bool_and("ahead").alias("ahead")).filter("ahead").collect()}
        moving = {m: terms & (m in split) for m, terms in moving.items()}
    return moving


def fit_patterns(patterns: DataFrame, spec: DesignSpec, ties: str = "efron", eps: float = 1e-9) -> CoxFit:
    """Fit the model to a pattern table from ``collapse`` (ideally materialized).

    Newton steps go on until the log-likelihood changes by at most ``eps`` of
    its value, however many that takes, or until no step raises it.
    """
    if ties not in ("efron", "breslow"):
        raise ValueError("ties must be 'efron' or 'breslow'")
    collapsed = patterns.withColumns({"_x": F.array(*spec.columns()), "_model": F.lit(0)}).persist()
    totals = model_totals(collapsed, len(spec.terms))
    if not totals:
        raise ValueError("no complete model rows")
    counts, means, spans = totals[0][0], np.array([totals[0][1]]), np.array([totals[0][2]])
    cached = [patterns, collapsed]
    collapsed = in_few_tasks(collapsed, counts["patterns"])

    maxima = search_maxima(collapsed, means, ties, eps)
    found, infinite = maxima[0], unbounded_terms(collapsed, maxima, spans)[0]
    notes: list[str] = []
    if not found.converged:
        notes.append("did not converge: no further step raises the likelihood")
    if found.singular:
        notes.append("information matrix is singular; some coefficients are not identified")
    event_totals = found.sums.dx.sum(axis=0) + found.sums.d.sum() * means[0]
    without_events = np.array([level is not None for _, level in spec.term_sources], bool) & (event_totals < 0.5)
    notes += [f"{spec.terms[j]} has no events; its coefficient may be infinite" for j in np.flatnonzero(without_events)]
    together = [spec.terms[j] for j in np.flatnonzero(infinite & ~without_events)]
    if together:
        notes.append(f"{', '.join(together)} split the events off perfectly; no finite coefficients exist")
    for note in notes:
        warnings.warn(f"Cox fit: {note}", RuntimeWarning, stacklevel=2)
    return CoxFit(
        spec=spec, ties=ties, beta=found.beta, info=found.info, cov=found.covariance(), means=means[0],
        loglik_null=found.loglik_null, loglik=found.loglik, score_test=found.score_test, iterations=found.iterations,
        converged=found.converged, singular=found.singular, n=counts["n"], n_event=counts["n_event"], sums=found.sums,
        collapsed=collapsed, notes=notes, cache={"persisted": cached},
    )


def in_few_tasks(patterns: DataFrame, n_patterns: int) -> DataFrame:
    """``patterns`` in no more partitions than their number needs, as every task of a step sends its own sums."""
    wanted = max(1, math.ceil(n_patterns / PATTERNS_PER_TASK))
    return patterns.coalesce(wanted) if patterns.rdd.getNumPartitions() > wanted else patterns


def model_totals(patterns: DataFrame, p: int) -> dict[int, tuple[dict, np.ndarray, np.ndarray]]:
    """Per model: its counts of patterns, rows and events, and the mean and range of each term."""
    rows = patterns.groupBy("_model").agg(
        F.count("*").alias("patterns"),
        F.sum("w").alias("n"),
        F.sum(F.when(F.col("event") == 1, F.col("w")).otherwise(0)).alias("n_event"),
        F.array(*[F.sum(F.col("_x")[j] * F.col("w")) / F.sum("w") for j in range(p)]).alias("means"),
        F.array(*[F.max(F.col("_x")[j]) - F.min(F.col("_x")[j]) for j in range(p)]).alias("spans"),
    )
    return {
        r["_model"]: (
            {c: int(r[c]) for c in ("patterns", "n", "n_event")},
            np.array(r["means"], np.float64),
            np.array(r["spans"], np.float64),
        )
        for r in rows.collect()
    }
