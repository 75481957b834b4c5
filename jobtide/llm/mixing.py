"""Sampling a corpus so that its tokens meet target shares of source, language and topic at once.

Tokens are totalled per cell, a combination of values. Iterative proportional fitting rakes the
cells to the targets of one dimension after another (Deming and Stephan, 1940), and a document is
then drawn with the probability of its cell: its raked tokens over its available ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.tasks import checkpoint, get_temp_column_name
from jobtide.operators.frames import literal_table

_log = logging.getLogger(__name__)

T = TypeVar("T")

# For each dimension, the weight of each value. None stands for null and all values not named.
Targets = Mapping[str, Mapping[str | None, float]]

# The first topic with one of its cues in a text wins.
TOPIC_CUES = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": ("token", "password", "import ", "function", "://"),
    "contact": ("@", "+1 (", "Phone"),
    "listing": (" | ",),
}

_TOLERANCE = 1e-6
_MAX_SWEEPS = 1_000
# The parts of the wanted budget that are tried in turn, until the targets can be met.
_BUDGET_STEPS = 0.9 ** np.arange(40)
# So many cells are raked in memory, which saves several jobs a sweep. More are raked as a table.
_CELLS_IN_MEMORY = 200_000


def infer_topic(text: Column, cues: Mapping[str, Sequence[str]] = TOPIC_CUES) -> Column:
    """A coarse topic for corpora that carry none: the first whose cue occurs, or "general"."""
    found = [
        F.when(reduce(or_, map(text.contains, words)), topic)
        for topic, words in cues.items()
    ]
    return F.coalesce(*found, F.lit("general"))


def count_words(text: Column) -> Column:
    """The runs without ASCII white space, as a stand-in for tokens. A null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def aggregate_tokens(
    documents: DataFrame, dimensions: Mapping[str, Column], tokens: Column
) -> DataFrame:
    """The ``tokens`` for each combination of the dimensions' values, as text, in one pass."""
    values = [value.cast("string").alias(name) for name, value in dimensions.items()]
    return checkpoint(documents.groupBy(*values).agg(F.sum(tokens).alias("tokens")))


def _sum_tokens_by_value(totals: DataFrame, dimension: str) -> DataFrame:
    """The ``tokens`` of each ``value`` that has any."""
    values = totals.groupBy(F.col(dimension).alias("value"))
    return values.agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")


def _join_values(cells: DataFrame, values: DataFrame, dimension: str) -> DataFrame:
    """Give each cell the other columns of its ``value``, which may be null."""
    return cells.join(values, F.col(dimension).eqNullSafe(F.col("value")), "left").drop(
        "value"
    )


def compute_tempered_targets(
    totals: DataFrame, dimension: str, exponent: float = 0.5, max_boost: float = 1.5
) -> DataFrame:
    """Targets that follow the tokens raised to ``exponent``, which evens out a dominant value.

    No value gets over ``max_boost`` times its natural share, so a rare one can't starve the budget.
    Every ``value`` with tokens, null included, gets a ``weight`` of its own.
    """
    sizes = checkpoint(_sum_tokens_by_value(totals, dimension))
    tokens = F.col("tokens")
    tempered = tokens**exponent
    total, free = sizes.agg(F.sum(tokens), F.sum(tempered)).first()
    ceiling = max_boost * tokens / (total or 1)
    scale = 1 / (free or 1)
    held = 0
    # What values at their ceiling can't take goes to the others, until no more of them reach it.
    while True:
        is_held = scale * tempered >= ceiling
        count, taken, free = sizes.agg(
            F.count_if(is_held),
            F.sum(F.when(is_held, ceiling)),
            F.sum(F.when(~is_held, tempered)),
        ).first()
        if count <= held or not free:
            return sizes.select(
                "value", F.least(scale * tempered, ceiling).alias("weight")
            )
        scale, held = (1 - taken) / free, count


def rake(
    available: np.ndarray,
    values: Sequence[np.ndarray],
    marginals: Sequence[np.ndarray],
    start: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, bool]:
    """The probability of each cell, and whether the expected tokens then meet all marginals.

    ``values[d]`` holds each cell's place in ``marginals[d]``. A probability is ``start`` times one
    factor per dimension, cut off at 1 because no document is drawn twice.
    """
    factors = start * np.ones(len(available))
    for _ in range(_MAX_SWEEPS):
        is_met, before = True, np.minimum(factors, 1)
        for places, wanted in zip(values, marginals):
            drawn = np.bincount(places, available * np.minimum(factors, 1), len(wanted))
            is_met &= np.allclose(drawn, wanted, rtol=_TOLERANCE)
            ratios = np.divide(wanted, drawn, out=1.0 * (wanted > 0), where=drawn > 0)
            factors = np.minimum(factors * ratios[places], 1e100)
        if is_met or np.allclose(
            np.minimum(factors, 1), before, rtol=_TOLERANCE**2, atol=1e-15
        ):
            break
    return np.minimum(factors, 1), is_met


def _rake_distributed(
    cells: DataFrame, dimensions: Sequence[str], budget: float
) -> tuple[DataFrame, bool]:
    """``rake`` by aggregations and joins, starting from each cell's ``probability``."""
    factor = F.col("factor")
    drawn = F.col("drawn")
    before = F.col("probability")
    probability = F.least(factor, F.lit(1.0))
    is_steady = F.abs(probability - before) <= 1e-15 + _TOLERANCE**2 * before
    cells = cells.withColumn("factor", before)
    for _ in range(_MAX_SWEEPS):
        cells = cells.withColumns({"probability": probability, "is_met": F.lit(True)})
        for name in dimensions:
            values = cells.groupBy(F.col(name).alias("value"))
            sums = values.agg(F.sum(F.col("tokens") * probability).alias("drawn"))
            wanted = budget * F.col(f"{name}_share")
            ratio = F.when(drawn > 0, wanted / drawn).otherwise(
                (wanted > 0).cast("double")
            )
            step = {
                "factor": F.least(factor * ratio, F.lit(1e100)),
                "is_met": F.col("is_met")
                & (F.abs(drawn - wanted) <= 1e-8 + _TOLERANCE * wanted),
            }
            cells = _join_values(cells, sums, name).withColumns(step).drop("drawn")
        cells = checkpoint(cells)
        is_met, has_settled = cells.agg(F.every("is_met"), F.every(is_steady)).first()
        if is_met or has_settled:
            break
    return cells.withColumn("probability", probability).drop("factor", "is_met"), is_met


def _fit_targets(
    rake_from: Callable[[T, Sequence[str], float], tuple[T, bool]],
    start: T,
    dimensions: Sequence[str],
    budget: float,
) -> T:
    """Rake at the largest budget that meets all targets, or else meet the last dimension's."""
    full, is_met = rake_from(start, dimensions, budget)
    if is_met:
        return full
    _, *smaller, least = (budget * _BUDGET_STEPS).tolist()
    # A mixture can always be thinned, so targets that fail at the least budget fail at any.
    thinnest, is_met = rake_from(start, dimensions, least)
    if not is_met:
        _log.warning(
            "The targets for %s can't all be met together.", ", ".join(dimensions)
        )
        return rake_from(full, dimensions[-1:], budget)[0]
    for part in smaller:
        raked, is_met = rake_from(start, dimensions, part)
        if is_met:
            return raked
    return thinnest


def _fit_targets_in_memory(
    cells: DataFrame, dimensions: Sequence[str], budget: float
) -> DataFrame:
    """``_meet_targets`` for cells that are few enough to collect and to broadcast."""
    table = cells.toArrow().sort_by([(name, "ascending") for name in dimensions])
    available = table["tokens"].to_numpy()
    places = {}
    shares = {}
    for name in dimensions:
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        _, firsts, places[name] = np.unique(
            codes, return_index=True, return_inverse=True
        )
        shares[name] = table[f"{name}_share"].to_numpy()[firsts]

    def rake_from(
        start: np.ndarray, names: Sequence[str], part: float
    ) -> tuple[np.ndarray, bool]:
        return rake(
            available,
            [places[n] for n in names],
            [part * shares[n] for n in names],
            start,
        )

    probabilities = _fit_targets(rake_from, np.ones(len(table)), dimensions, budget)
    raked = table.select(dimensions).append_column(
        "probability", pa.array(probabilities)
    )
    return F.broadcast(cells.sparkSession.createDataFrame(raked))


def calibrate(
    totals: DataFrame, targets: Mapping[str, DataFrame], keep_share: float
) -> DataFrame:
    """Each cell and its ``probability``, to meet the targets with ``keep_share`` of the tokens.

    ``targets`` holds a ``weight`` per ``value``. Values without tokens cede theirs to the others.
    If some value has too few tokens, the budget shrinks until the targets can be met. If they
    contradict each other at any budget, a warning is logged and the last dimension prevails.
    """
    cells = totals.withColumn("tokens", F.zeroifnull("tokens"))
    count, total = cells.agg(F.count("*"), F.zeroifnull(F.sum("tokens"))).first()
    budget = keep_share * total
    weight = F.col("weight")
    for name, weights in targets.items():
        supply = _sum_tokens_by_value(totals, name).toDF(name, "tokens")
        wanted = _join_values(supply, weights, name).filter(weight > 0)
        whole, scarcest = wanted.agg(
            F.sum(weight), F.min(F.col("tokens") / weight)
        ).first()
        if whole:
            budget = min(budget, whole * scarcest)
        shares = wanted.select(name, weight / (whole or 1)).toDF(
            "value", f"{name}_share"
        )
        cells = _join_values(cells, shares, name).fillna(0.0, f"{name}_share")

    dimensions = list(targets)
    if count <= _CELLS_IN_MEMORY:
        return _fit_targets_in_memory(cells, dimensions, budget)
    start = checkpoint(cells).withColumn("probability", F.lit(1.0))
    return _fit_targets(_rake_distributed, start, dimensions, budget).select(
        *dimensions, "probability"
    )


def draw(
    documents: DataFrame,
    dimensions: Mapping[str, Column],
    calibrated: DataFrame,
    name: str = "draw",
    seed: int = 0,
) -> DataFrame:
    """Add or replace the struct ``name``: a row's ``probability`` and whether it is ``sampled``.

    Documents are shuffled only if the cells are too many to broadcast. The draw is a hash of
    ``doc_id``, or of ``text`` where that is null, so a retried task and a repeated row decide
    alike. Null values belong to the target None, and have probability 0 if there is no such target.
    An empty text is drawn like the rest of its cell, but a value without any tokens is never drawn.
    """
    working = get_temp_column_name(documents)
    cell = F.array(*(value.cast("string") for value in dimensions.values()))
    entry = F.struct(F.array(*dimensions).alias("cell"), "probability")
    cells = calibrated.select(entry.alias(working))
    probability = F.zeroifnull(F.col(working)["probability"])
    identity = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 11) / 2.0**53
    outcome = F.struct(
        probability.alias("probability"), (chance < probability).alias("sampled")
    )
    joined = documents.join(cells, cell == F.col(working)["cell"], "left")
    return joined.withColumn(name, outcome).drop(*{working} - {name})


def _null_if_unlisted(value: Column, weights: Mapping[str | None, float]) -> Column:
    """The value if ``weights`` names it, and otherwise null."""
    value = value.cast("string")
    return F.when(value.isin([name for name in weights if name is not None]), value)


def mix(
    documents: DataFrame,
    targets: Targets | None = None,
    keep_share: float = 0.6,
    name: str = "draw",
) -> DataFrame:
    """``draw`` by ``source``, ``lang`` and the ``topic_of`` the text, counting words as tokens.

    Dimensions that ``targets`` leaves out get ``tempered_targets``. Every row stays.
    """
    text = F.col("text")
    dimensions = {
        "topic": infer_topic(text),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    given = {
        key: weights for key in dimensions if (weights := (targets or {}).get(key))
    }
    dimensions |= {
        key: _null_if_unlisted(dimensions[key], weights)
        for key, weights in given.items()
    }
    totals = aggregate_tokens(documents, dimensions, count_words(text))

    def weights_of(key: str) -> DataFrame:
        if key not in given:
            return compute_tempered_targets(totals, key)
        return literal_table(
            totals.sparkSession, given[key].items(), "value string, weight double"
        )

    calibrated = calibrate(
        totals, {key: weights_of(key) for key in dimensions}, keep_share
    )
    return draw(documents, dimensions, calibrated, name)


def sample_mixture(
    documents: DataFrame, targets: Targets | None = None, keep_share: float = 0.6
) -> DataFrame:
    """The rows that ``mix`` samples, with their columns unchanged."""
    name = get_temp_column_name(documents)
    return (
        mix(documents, targets, keep_share, name)
        .filter(F.col(name)["sampled"])
        .drop(name)
    )
