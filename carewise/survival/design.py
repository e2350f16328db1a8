"""Model matrices: numeric covariates as they are, text covariates as level indicators.

The first level of each text covariate in sorted (binary string) order is the
baseline and gets no column; every other level present in the model rows gets
a 0/1 column named column name plus level, e.g. ``SEXmale``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DesignSpec:
    """Covariates of a model and the levels seen for each text covariate."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    levels: dict[str, tuple[str, ...]]

    @property
    def terms(self) -> list[str]:
        names = list(self.numeric)
        for column in self.categorical:
            names += [f"{column}{level}" for level in self.levels[column][1:]]
        return names

    @property
    def term_sources(self) -> list[tuple[str, str | None]]:
        """(covariate, level) per term; level is None for numeric terms."""
        out: list[tuple[str, str | None]] = [(c, None) for c in self.numeric]
        for column in self.categorical:
            out += [(column, level) for level in self.levels[column][1:]]
        return out

    @property
    def covariates(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    def columns(self) -> list[Column]:
        """One double expression per term, in term order."""
        exprs = [F.col(c).cast("double") for c in self.numeric]
        for column, level in self.term_sources[len(self.numeric):]:
            exprs.append((F.col(column) == F.lit(level)).cast("double"))
        return exprs

    def linear_predictor(self, beta, means) -> Column:
        """``(x - means) . beta`` as one fixed-order expression, so equal covariates give bit-equal scores."""
        total = F.lit(0.0)
        for expr, b, m in zip(self.columns(), beta, means):
            total = total + (expr - F.lit(float(m))) * F.lit(float(b))
        return total


def design_spec(rows: DataFrame, numeric: list[str], categorical: list[str]) -> DesignSpec:
    """Find the levels of each text covariate among ``rows``, sorted as binary strings.

    One aggregate collects the distinct levels, each of which becomes a term of
    the model.
    """
    levels: dict[str, tuple[str, ...]] = {}
    if categorical:
        sets = rows.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categorical]).first()
        for c in categorical:
            found = sorted(sets[c], key=lambda s: s.encode("utf-8"))
            if not found:
                raise ValueError(f"{c} has no levels in the model rows")
            levels[c] = tuple(found)
    return DesignSpec(tuple(numeric), tuple(categorical), levels)


def column_names(terms: list[str], taken: list[str]) -> list[str]:
    """Names for the columns of ``terms`` that also differ without regard to case, as most tables require.

    A term keeps its name unless an earlier column has it in another case, as
    with ``StMS`` and ``Stms``; it then gets the first free number after it (``Stms_2``).
    """
    reserved = {name.lower() for name in [*taken, *terms]}
    used = {name.lower() for name in taken}
    names = []
    for term in terms:
        name, number = term, 2
        if term.lower() in used:
            while f"{term}_{number}".lower() in reserved | used:
                number += 1
            name = f"{term}_{number}"
        used.add(name.lower())
        names.append(name)
    return names


def design_matrix(rows: DataFrame, spec: DesignSpec, keep: list[str], time: str, event: str) -> DataFrame:
    """``keep`` columns, then time and event, then one double column per term, named by ``column_names``."""
    names = column_names(spec.terms, [*keep, "time", "event"])
    terms = [expr.alias(name) for expr, name in zip(spec.columns(), names)]
    return rows.select(*keep, F.col(time).alias("time"), F.col(event).alias("event"), *terms)
