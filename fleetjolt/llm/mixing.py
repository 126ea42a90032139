"""Sample a corpus to target token shares using iterative proportional fitting (Deming and Stephan, 1940).

Documents with the same value in every dimension, such as source, language and topic, form a cell. Raking scales the
cells' sampling rates to each dimension's targets in turn until they converge. It operates only on the cell table.
Documents are scanned once to aggregate that table and once for sampling, and skewed cells are partially aggregated
before any shuffle.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, least, lit

from fleetjolt.functions.sql import columns, literal, named_struct
from fleetjolt.llm.batches import map_texts, values
from fleetjolt.llm.corpus import DOCUMENT_KEY
from fleetjolt.llm.topics import Topics
from fleetjolt.llm.words import folded
from fleetjolt.operators.materialize import (
    prepare_lookup,
    prepare_lookup_with_metrics,
    materialize,
    materialize_with_metrics,
)

logger = logging.getLogger(__name__)

Target = Mapping[str | None, float] | float
"""Either a weight per dimension value (unlisted values get zero) or an exponent applied to each value's token count,
where 1 preserves the natural shares and 0 makes them uniform. With an exponent, a value too rare to fill its share is
sampled at the maximum rate, and the shortfall is redistributed to the other values."""

MAX_LOCAL_CELLS = 100_000
"""Maximum number of cells to rake in driver memory. Larger tables run the same steps as Spark jobs."""


def with_words_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add the ``n_words`` and ``topic`` columns if missing, leaving existing columns unchanged.

    ``topics`` is the number of topics to fit eagerly, per ``lang`` if that column exists. A text without words gets
    a null topic.
    """
    existing_columns = {name.lower() for name in docs.columns}
    if "topic" not in existing_columns:
        labelled = Topics(topics).label(
            docs, "lang" if "lang" in existing_columns else "NULL"
        )
        return labelled.select(
            "row.*",
            *(name for name in ("n_words", "topic") if name not in existing_columns),
        )
    if "n_words" in existing_columns:
        return docs
    word_count = map_texts(
        "text",
        lambda texts: (len(folded(text).split()) for text in values(texts)),
        "bigint",
    )
    # The explode prevents Spark from duplicating the UDF into each downstream filter.
    return docs.select("*", explode(array(word_count)).alias("n_words"))


@dataclass(frozen=True)
class Mixture:
    """The ``tokens`` and sampling ``rate`` of each ``cell``, and the maximum relative error across targets."""

    dimensions: tuple[str, ...]
    cells: DataFrame
    error: float

    @classmethod
    def rake(
        cls,
        docs: DataFrame,
        targets: Mapping[str, Target],
        tokens: str,
        budget_share: float,
        *,
        max_rate: float = 1.0,
        tolerance: float = 1e-4,
        max_sweeps: int = 200,
    ) -> "Mixture":
        """Fit rates that sample ``budget_share`` of the corpus's ``tokens`` in the target proportions.

        ``targets`` is keyed by dimension column. Values are compared as strings, and null is its own category. Null,
        negative and non-numeric token counts are treated as 0. Rates are capped at ``max_rate``; a cap above 1 allows
        documents to be repeated.

        If the targets conflict or require more tokens than are available, the result of the last sweep is returned.
        The remaining deviation is stored in ``error`` and logged as a warning.
        """
        if not targets or min(budget_share, max_rate) <= 0:
            raise ValueError(
                "there must be a target, and budget_share and max_rate must be positive"
            )
        cell_totals = docs.groupBy(expr(f"{_cell_key(tuple(targets))} AS cell")).agg(
            *columns(
                tokens=f"double(sum(greatest(try_cast(string(`{tokens}`) AS DECIMAL(24, 4)), 0)))"
            )
        )
        cells, metrics = materialize_with_metrics(
            cell_totals, cells="count(*)", tokens="coalesce(sum(tokens), 0)"
        )
        budget = budget_share * metrics["tokens"]
        for axis, (dimension, target) in enumerate(targets.items()):
            cells = _with_token_targets(
                cells, axis, dimension, target, budget, max(max_rate, budget_share)
            )
        cells = cells.withColumn("rate", lit(float(min(budget_share, max_rate))))

        table = (
            _LocalRakingTable
            if metrics["cells"] <= MAX_LOCAL_CELLS
            else _DistributedRakingTable
        )(cells, len(targets))
        error = table.error()
        for _ in range(max_sweeps):
            if error <= tolerance:
                break
            for axis in range(len(targets)):
                table.scale(axis, float(max_rate))
            error = table.error()
        if error > tolerance:
            logger.warning(
                "the mixture misses one of its targets by %.2f %%", 100 * error
            )
        return cls(tuple(targets), table.rows().select("cell", "tokens", "rate"), error)

    def sample(
        self,
        docs: DataFrame,
        seed: int = 0,
        rate_column: str | None = "rate",
        key: str = DOCUMENT_KEY,
    ) -> DataFrame:
        """Sample each row at its cell's rate (expected number of copies), writing the rate to ``rate_column`` if set.

        Sampling hashes the seed and ``key`` (id and text by default), so it is deterministic across retries and
        repartitioning, and duplicate rows are kept or dropped together. Rows in cells absent from the mixture are
        never sampled.
        """
        uniform_expr = f"shiftrightunsigned(xxhash64({seed}L, {key}), 11) / {2**53}D"
        # Names longer than any input column cannot collide. Nesting the row instead would prevent column pruning.
        cell_col, rate_col, copy_col = (
            "_" * max(map(len, docs.columns)) + name
            for name in ("cell", "rate", "copy")
        )
        sampled = (
            docs.withColumn(cell_col, expr(_cell_key(self.dimensions)))
            .join(
                prepare_lookup(
                    self.cells.select("cell", "rate").toDF(cell_col, rate_col)
                ),
                cell_col,
            )
            .withColumn(
                copy_col,
                expr(
                    f"explode(array_repeat(true, int(ceil({rate_col} - {uniform_expr}))))"
                ),
            )
        )
        return (
            sampled.withColumn(rate_column, col(rate_col)) if rate_column else sampled
        ).drop(cell_col, rate_col, copy_col)


def _cell_key(dimensions: tuple[str, ...]) -> str:
    return named_struct(
        **{dimension: f"string(`{dimension}`)" for dimension in dimensions}
    )


def _with_token_targets(
    cells: DataFrame,
    axis: int,
    dimension: str,
    target: Target,
    budget: float,
    max_rate: float,
) -> DataFrame:
    """Add each cell's non-null dimension key (``value<axis>``) and that key's target token count (``goal<axis>``)."""
    value_col = f"value{axis}"
    cells = cells.withColumn(
        value_col, expr(f"coalesce('=' || cell.`{dimension}`, '')")
    )
    if isinstance(target, Mapping):
        if not target or min(target.values()) < 0:
            raise ValueError(
                f"the target of {dimension} needs weights, and none may be negative"
            )
        entries = (
            f"{literal('' if key is None else f'={key}')}, {float(share)!r}D"
            for key, share in target.items()
        )
        weight = f"coalesce(try_element_at(map({', '.join(entries)}), {value_col}), 0)"
        limit = "double('inf')"
    else:
        weight = f"pow(sum(tokens), {float(target)!r}D)"
        limit = f"sum(tokens) * {float(max_rate)!r}D"
    # Values without tokens get zero weight, so the budget is split among the others.
    weights = cells.groupBy(value_col).agg(
        *columns(weight=f"IF(sum(tokens) > 0, {weight}, 0)", most=limit)
    )
    weights, metrics = prepare_lookup_with_metrics(
        weights, weight="sum(weight)", tightest="min(try_divide(most, weight))"
    )
    level = budget / (metrics["weight"] or 1)
    if metrics["weight"] and level > metrics["tightest"]:
        level = _solve_water_filling_level(weights, budget, level)
    target_tokens = least(col("weight") * level, "most")
    return (
        cells.join(weights, value_col)
        .withColumn(f"goal{axis}", target_tokens)
        .drop("weight", "most")
    )


def _solve_water_filling_level(
    weights: DataFrame, budget: float, level: float
) -> float:
    """Find the tokens per unit of ``weight`` that fill the budget, with each value capped at its ``most``."""
    num_capped = 0
    while True:
        is_capped = f"most <= weight * {level!r}D"
        stats = weights.selectExpr(
            f"count_if({is_capped}) AS exhausted",
            f"sum(IF({is_capped}, most, 0)) AS given",
            f"sum(IF({is_capped}, 0, weight)) AS open_weight",
        ).first()
        if stats.exhausted <= num_capped or not stats.open_weight:
            return level
        num_capped = stats.exhausted
        level = (budget - stats.given) / stats.open_weight


class _LocalRakingTable:
    """In-memory raking for a cell table small enough to collect to the driver."""

    def __init__(self, cells: DataFrame, num_axes: int) -> None:
        self.spark = cells.sparkSession
        self.table = cells.toArrow()
        self.table = self.table.sort_by(
            [(f"value{axis}", "ascending") for axis in range(num_axes)]
        )
        self.tokens, self.rates = (
            self.table["tokens"].to_numpy(),
            self.table["rate"].to_numpy(),
        )
        self.goals = [self.table[f"goal{axis}"].to_numpy() for axis in range(num_axes)]
        self.groups = [
            np.unique(self.table[f"value{axis}"].to_numpy(), return_inverse=True)[1]
            for axis in range(num_axes)
        ]

    def _drawn(self, axis: int) -> np.ndarray:
        return np.bincount(self.groups[axis], self.tokens * self.rates)[
            self.groups[axis]
        ]

    def scale(self, axis: int, max_rate: float) -> None:
        expected_tokens = self._drawn(axis)
        factors = np.divide(
            self.goals[axis],
            expected_tokens,
            out=np.ones(len(expected_tokens)),
            where=expected_tokens > 0,
        )
        # If a target needs all available tokens, set max_rate directly; scaling would only approach it.
        available_tokens = np.bincount(self.groups[axis], self.tokens)[
            self.groups[axis]
        ]
        is_capped = (
            (self.goals[axis] >= available_tokens * max_rate)
            & (expected_tokens > 0)
            & (self.rates > 0)
        )
        self.rates = np.where(
            is_capped, max_rate, np.minimum(self.rates * factors, max_rate)
        )

    def error(self) -> float:
        errors = (
            abs(self._drawn(axis) - target) / np.maximum(target, 1)
            for axis, target in enumerate(self.goals)
        )
        return float(max(axis_errors.max(initial=0) for axis_errors in errors))

    def rows(self) -> DataFrame:
        return self.spark.createDataFrame(
            self.table.drop_columns("rate").append_column("rate", pa.array(self.rates))
        )


class _DistributedRakingTable:
    """Spark implementation of the same raking steps, for a cell table of any size."""

    def __init__(self, cells: DataFrame, num_axes: int) -> None:
        self.cells = materialize(cells)
        self.axes = num_axes

    def scale(self, axis: int, max_rate: float) -> None:
        sums = self.cells.groupBy(f"value{axis}").agg(
            *columns(drawn="sum(tokens * rate)", available="sum(tokens)")
        )
        rate_cap = f"{max_rate!r}D"
        is_capped = f"goal{axis} >= available * {rate_cap} AND drawn > 0 AND rate > 0"
        rate_expr = f"IF({is_capped}, {rate_cap}, least(rate * coalesce(try_divide(goal{axis}, drawn), 1), {rate_cap}))"
        scaled = self.cells.join(prepare_lookup(sums), f"value{axis}").withColumn(
            "rate", expr(rate_expr)
        )
        self.cells = materialize(scaled.drop("drawn", "available"))

    def error(self) -> float:
        marginals = ", ".join(
            f"{axis}, value{axis}, goal{axis}" for axis in range(self.axes)
        )
        return (
            self.cells.selectExpr(
                "tokens * rate AS drawn",
                f"stack({self.axes}, {marginals}) AS (axis, value, goal)",
            )
            .groupBy("axis", "value", "goal")
            .agg(*columns(miss="abs(sum(drawn) - goal) / greatest(goal, 1)"))
            .agg(*columns(error="coalesce(max(miss), 0)"))
            .first()
            .error
        )

    def rows(self) -> DataFrame:
        return self.cells
