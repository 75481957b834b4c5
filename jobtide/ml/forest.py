"""The main model: a class-balanced random forest of shallow trees."""

from __future__ import annotations

import statistics
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.ml import holdout
from jobtide.ml.features import (
    CLASS_NAMES,
    DISPLAY_NAMES,
    FEATURES,
    balanced_weights,
    count_classes,
    encode,
    lookup_value,
)
from jobtide.operators.frames import literal_table
from jobtide.operators.parallel import run_concurrently
from jobtide.sources.store import Draft, Store

MAX_DEPTH = 3
SEED = 42
EVALUATION_TREES = 100
FINAL_TREES = 200
REPORTED_FEATURES = 12

ROWS_PER_PARTITION = 100_000
MIN_PARTITIONS = 4
WEIGHT_STEPS = 2**16

# Each row is in 17 of 27 bags, close to the 63.2% inclusion rate of bootstrap sampling.
BAGS = 27
EXCLUDED_BAGS_PER_ROW = 10


def _assemble_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)


@contextmanager
def _cache_training_vectors(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with one feature vector per example.

    Spark's bootstrap sampling depends on row position. Partitioning and sorting by ``row_id``
    makes training deterministic regardless of cluster, input order or executor loss.
    """
    num_partitions = max(MIN_PARTITIONS, examples.count() // ROWS_PER_PARTITION)
    partitioned = examples.repartition(num_partitions, "row_id").sortWithinPartitions(
        "row_id"
    )
    cached = (
        _assemble_features(partitioned)
        .drop(*FEATURES)
        .withColumn("rows", F.lit(1))
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _fit(
    train_df: DataFrame, class_counts: Counter, num_trees: int, **options
) -> RandomForestClassificationModel:
    classifier = RandomForestClassifier(
        labelCol="target",
        weightCol="weight",
        numTrees=num_trees,
        maxDepth=MAX_DEPTH,
        impurity="gini",
        **{"seed": SEED, **options},
    )
    # Quantise the weights so floating-point sums are exact regardless of task completion order.
    weights = {
        target: round(weight * WEIGHT_STEPS) / WEIGHT_STEPS
        for target, weight in balanced_weights(class_counts).items()
    }
    return classifier.fit(
        train_df.withColumn("weight", lookup_value(F.col("target"), weights))
    )


def _score(
    model: RandomForestClassificationModel, rows: DataFrame, column: str
) -> DataFrame:
    model.setProbabilityCol(column).setPredictionCol("").setRawPredictionCol("")
    return model.transform(rows).withColumn(column, vector_to_array(F.col(column))[1])


def _fit_and_predict_held_out(
    examples: DataFrame,
    split: holdout.Split,
    train: Callable[[DataFrame, Counter, int], RandomForestClassificationModel],
) -> DataFrame:
    """Fit the split's models concurrently and return their held-out predictions.

    Each model's class weights are computed from its own training rows.
    """
    with _cache_training_vectors(examples.withColumn("fold", split.fold())) as vectors:

        def fit_scorer(model_index: int, class_counts: Counter) -> holdout.Scorer:
            if len(class_counts) < 2:
                return holdout.constant_scorer(class_counts)
            train_df = holdout.get_training_rows(vectors, split.left_out[model_index])
            return partial(_score, train(train_df, class_counts, model_index))

        fit_args = enumerate(holdout.count_training_classes(vectors, split))
        scorers = run_concurrently(
            examples.sparkSession, [partial(fit_scorer, *args) for args in fit_args]
        )
    return holdout.predict_held_out(_assemble_features(examples), split, scorers)


def cross_validate(
    examples: DataFrame, split: holdout.Split = holdout.k_fold()
) -> DataFrame:
    """Return the out-of-fold prediction for each example, using five folds by default."""

    def train(
        rows: DataFrame, class_counts: Counter, _: int
    ) -> RandomForestClassificationModel:
        return _fit(rows, class_counts, EVALUATION_TREES)

    return _fit_and_predict_held_out(examples, split, train)


def leave_one_out(examples: DataFrame) -> DataFrame:
    """Approximate leave-one-out predictions with Breiman's out-of-bag estimate.

    Training one forest per example is infeasible. Instead, each example is scored by 100 trees
    whose samples exclude it but together cover nearly all other rows. Spark doesn't expose its
    bootstrap samples, so the bags are sampled here, each shared by ten trees.
    """

    def train(
        bag: DataFrame, class_counts: Counter, bag_index: int
    ) -> RandomForestClassificationModel:
        num_trees = EVALUATION_TREES // EXCLUDED_BAGS_PER_ROW
        return _fit(
            bag, class_counts, num_trees, bootstrap=False, seed=SEED + bag_index
        )

    return _fit_and_predict_held_out(
        examples, holdout.overlapping_bags(BAGS, EXCLUDED_BAGS_PER_ROW), train
    ).drop("fold")


@dataclass(frozen=True)
class FinalForest:
    """The forest trained on all examples, with the encodings needed to score new postings.

    If a class is missing from the training data, ``model`` is None and the remaining class is
    always predicted.
    """

    model: RandomForestClassificationModel | None
    encodings: DataFrame
    class_rows: Counter

    @classmethod
    def fit(cls, examples: DataFrame, encodings: DataFrame) -> FinalForest:
        """Train on the output of ``features.build_training_set``."""
        with _cache_training_vectors(examples) as train_df:
            class_counts = count_classes(train_df)
            model = (
                _fit(train_df, class_counts, FINAL_TREES)
                if len(class_counts) == 2
                else None
            )
        return cls(model, encodings, class_counts)

    def publish(self, draft: Draft) -> Store:
        """Save the model and encodings to ``draft`` and commit it."""
        if self.model:
            self.model.save(draft.folder("forest"))
        draft.write("encodings", self.encodings)
        return draft.commit(class_rows=sorted(self.class_rows.items()))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FinalForest:
        """Load the latest published forest from ``model_dir``."""
        store = Store(spark, model_dir)
        encodings = store.read("encodings")
        class_counts = Counter(dict(store.notes["class_rows"]))
        if len(class_counts) < 2:
            return cls(None, encodings, class_counts)
        model = RandomForestClassificationModel.load(store.paths("forest")[0])
        return cls(model, encodings, class_counts)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Score the output of ``features.get_unlabelled_rows``."""
        encoded = encode(rows, self.encodings)
        if self.model:
            scored = _score(self.model, _assemble_features(encoded), "probability")
        else:
            scored = holdout.constant_scorer(self.class_rows)(encoded, "probability")
        predictions = holdout.with_prediction(scored.select("row_id", "probability"))
        return predictions.withColumn(
            "class_name", lookup_value(F.col("prediction"), CLASS_NAMES)
        )

    def importances(self) -> DataFrame:
        """Return the top twelve features by Gini importance."""
        scores = dict.fromkeys(FEATURES, 0.0)
        if self.model:
            scores.update(
                zip(FEATURES, self.model.featureImportances.toArray().tolist())
            )
        top_features = sorted(scores, key=lambda name: (-scores[name], name))[
            :REPORTED_FEATURES
        ]
        median = statistics.median(scores[name] for name in top_features)
        return literal_table(
            self.encodings.sparkSession,
            (
                (name, rank, DISPLAY_NAMES[name], scores[name], scores[name] > median)
                for rank, name in enumerate(top_features, start=1)
            ),
            "feature string, place int, display_name string, importance double, "
            "above_median boolean",
        )
