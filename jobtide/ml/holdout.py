"""Holdout splits and out-of-fold scoring for cross-validation and bagging."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# Rows in a fold are excluded from the same bags, so each row is held out with 0.1% of the others.
_BAG_FOLDS = 1_000

# Adds the probability of class 1 to encoded rows, in a column with the given name.
Scorer = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Split:
    """Hashes rows into ``folds`` by ID. ``left_out`` lists each model's held-out folds."""

    folds: int
    left_out: Sequence[Collection[int]]

    def fold(self) -> Column:
        """Return each row's fold index, which depends only on ``row_id``."""
        return F.pmod(F.xxhash64("row_id"), F.lit(self.folds)).cast("int")


def k_fold(num_folds: int = FOLDS) -> Split:
    """Build a k-fold cross-validation split with one model per fold."""
    return Split(num_folds, [[fold] for fold in range(num_folds)])


def overlapping_bags(num_bags: int, num_excluded: int) -> Split:
    """Build a split with one model per bag, excluding each row from ``num_excluded`` bags."""
    rng = random.Random(0)
    exclusions = [rng.sample(range(num_bags), num_excluded) for _ in range(_BAG_FOLDS)]
    held_out_folds = [
        [fold for fold, excluded_bags in enumerate(exclusions) if bag in excluded_bags]
        for bag in range(num_bags)
    ]
    return Split(len(exclusions), held_out_folds)


def constant_scorer(class_counts: Counter) -> Scorer:
    """Build a fallback scorer that predicts the only class present, or 0.5 if there are no rows."""
    probability = (
        class_counts[1] / class_counts.total() if class_counts.total() else 0.5
    )
    return lambda df, column: df.withColumn(column, F.lit(probability))


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a binary ``prediction`` column that is 1 where ``probability`` exceeds 0.5."""
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def _in_folds(folds: Collection[int]) -> Column:
    return F.expr(f"fold IN ({', '.join(map(str, folds))})")


def get_training_rows(df: DataFrame, held_out_folds: Collection[int]) -> DataFrame:
    """Return the rows outside the held-out folds. ``df`` must have a ``fold`` column."""
    return df.filter(~_in_folds(held_out_folds))


def count_training_classes(df: DataFrame, split: Split) -> list[Counter]:
    """Sum ``rows`` by target class over each model's training folds."""
    fold_counts = df.groupBy("fold", "target").agg(F.sum("rows")).collect()
    counts_per_model = [Counter() for _ in split.left_out]
    for class_counts, held_out_folds in zip(counts_per_model, map(set, split.left_out)):
        for fold, target, count in fold_counts:
            if fold not in held_out_folds:
                class_counts[target] += count
    return counts_per_model


def predict_held_out(
    examples: DataFrame, split: Split, scorers: Sequence[Scorer]
) -> DataFrame:
    """Score each example with the mean probability from the models that held out its fold.

    All models score in one pass, without a shuffle. Rows that no model held out get null.
    """
    scored = examples.withColumn("fold", split.fold())
    probability_sum = model_count = F.lit(0)
    for model_index, (scorer, held_out_folds) in enumerate(
        zip(scorers, split.left_out)
    ):
        scored = scorer(scored, f"chance_{model_index}")
        probability_sum += F.when(
            _in_folds(held_out_folds), F.col(f"chance_{model_index}")
        ).otherwise(0)
        model_count += _in_folds(held_out_folds).cast("int")
    probability = F.try_divide(probability_sum, model_count).alias("probability")
    return with_prediction(scored.select("row_id", "target", "fold", probability))
