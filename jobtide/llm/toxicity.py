"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation data usually records confirmed toxic documents and says little about the rest, so no
document is treated as a known negative. The model is linear in word and word-prefix features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm import pu_learning
from jobtide.llm.arrays import slice_by_size, byte_sizes, to_list_array, sorted_distinct
from jobtide.llm.pu_learning import SparseMatrix
from jobtide.llm.tasks import (
    SLICE_BYTES,
    checkpoint,
    map_partitions,
    map_text,
    get_temp_column_name,
    sanitize_text,
)
from jobtide.llm.words import split_words
from jobtide.operators.parallel import ensure_parallelism

# Word prefixes of these lengths let inflected forms and compounds share a weight.
_STEM_SIZES = (4, 5, 6, 7)
# Minimum log-likelihood ratio for a term to count as more frequent in toxic texts (p < 0.001).
_MIN_EVIDENCE = 6.0
# Minimum estimated toxic fraction of the texts containing a term. Keeps the features sparse.
_MIN_PRECISION = 0.3
# Assumed fraction of toxic documents when the labels don't include both classes.
_DEFAULT_PRIOR = 0.1


class ToxicityModel(NamedTuple):
    """Linear model with one weight per term: a lowercase word, or a prefix followed by ``*``."""

    terms: Sequence[str]
    weights: np.ndarray
    bias: float


class _Terms(NamedTuple):
    """The full and prefix forms of each vocabulary word, and the distinct words of each text."""

    forms: list[pa.Array]
    rows: np.ndarray
    codes: np.ndarray
    word_counts: np.ndarray


def _extract_terms(texts: pa.Array) -> _Terms:
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")
    )
    forms = [words.vocabulary]
    for size in _STEM_SIZES:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words.vocabulary, 0, size), size + 1, "*"
        )
        is_long_enough = pc.greater_equal(pc.utf8_length(words.vocabulary), size)
        forms.append(pc.if_else(is_long_enough, stems, None))
    vocab_size = max(len(words.vocabulary), 1)
    rows, codes = np.divmod(
        sorted_distinct(words.rows * vocab_size + words.codes), vocab_size
    )
    return _Terms(forms, rows, codes, np.bincount(words.rows, minlength=len(texts)))


def _length_factor(word_counts: np.ndarray) -> np.ndarray:
    """Return a factor that down-weights long texts, which match more terms by chance."""
    return ((word_counts + 50) / 150) ** -0.25


def _build_features(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    """Build a length-normalised document-term matrix, counting each distinct word once per text."""
    extracted = _extract_terms(texts)
    rows, columns = [], []
    for form in extracted.forms:
        term_indices = (
            pc.index_in(form, value_set=terms).fill_null(-1).to_numpy()[extracted.codes]
        )
        rows.append(extracted.rows[term_indices >= 0])
        columns.append(term_indices[term_indices >= 0])
    rows = np.concatenate(rows)
    columns = np.concatenate(columns)
    values = _length_factor(extracted.word_counts)[rows]
    return SparseMatrix(rows, columns, values, (len(texts), len(terms)))


def _get_document_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each distinct ``doc_id`` with its ``toxic`` label: 1, 0, or null if unlabelled."""
    doc_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(doc_labels, "doc_id", "left")
    )


def _sample_examples(
    documents: DataFrame, doc_labels: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Sample distinct positive and unlabelled texts. Only the bounded id sample is broadcast."""

    def sample_ids(ids: DataFrame, limit: int, is_positive: bool) -> DataFrame:
        sampled_ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        return sampled_ids.withColumn("is_positive", F.lit(is_positive))

    sampled_ids = sample_ids(
        doc_labels.filter("toxic = 1"), max_positives, True
    ).unionByName(sample_ids(doc_labels, max_unlabelled, False))
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    texts = texts.join(F.broadcast(sampled_ids), "doc_id")
    return checkpoint(texts.select("text", "is_positive").distinct())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        is_positive = np.asarray(batch["is_positive"])
        for chunk in slice_by_size(byte_sizes(batch["text"]), 2 * SLICE_BYTES):
            words = _extract_terms(batch["text"][chunk])
            terms = pa.concat_arrays(words.forms).dictionary_encode(
                null_encoding="encode"
            )
            counts = {"term": terms.dictionary}
            for name, mask in ("positive", is_positive), ("unlabelled", ~is_positive):
                doc_freqs = np.bincount(
                    words.codes, mask[chunk][words.rows], len(words.forms[0])
                )
                counts[name] = np.bincount(
                    terms.indices, np.tile(doc_freqs, len(words.forms))
                )
            yield counts


def _select_discriminative_terms(
    examples: DataFrame, positives_per_unlabelled: float, prior: float, limit: int
) -> pa.Table:
    """Select the terms most significantly overrepresented in toxic versus unlabelled texts."""
    counts = (
        map_partitions(
            examples, _count_terms, "term string, positive double, unlabelled double"
        )
        .dropna()
        .groupBy("term")
        .agg(F.sum("positive").alias("seen"), F.sum("unlabelled").alias("elsewhere"))
    )
    observed = F.col("seen")
    expected = (F.col("elsewhere") + 1) * positives_per_unlabelled
    evidence = observed * F.log(observed / expected) - (observed - expected)
    is_precise = (
        observed * prior
        >= _MIN_PRECISION * F.col("elsewhere") * positives_per_unlabelled
    )
    overrepresented = counts.filter((observed > expected) & is_precise)
    scored_terms = overrepresented.select("term", evidence.alias("evidence"))
    significant_terms = scored_terms.filter(F.col("evidence") >= _MIN_EVIDENCE)
    return significant_terms.orderBy(F.desc("evidence"), "term").limit(limit).toArrow()


def _collect_features(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the features and ``is_positive`` flags in an order independent of partitioning."""

    def featurise(texts: pa.Array) -> pa.Array:
        matrix = _build_features(texts, terms)
        order = np.lexsort((matrix.columns, matrix.rows))
        entries = [matrix.columns[order], matrix.values[order]]
        sizes = np.bincount(matrix.rows, minlength=len(texts))
        return to_list_array(
            pa.StructArray.from_arrays(entries, ["term", "value"]), sizes
        )

    entries = map_text(examples, featurise, "array<struct<term: int, value: double>>")
    sort_key = F.xxhash64("text").alias("key")
    table = examples.select("is_positive", sort_key, entries.alias("entries"))
    table = table.toArrow().sort_by(
        [("is_positive", "ascending"), ("key", "ascending")]
    )
    entry_lists = table["entries"].combine_chunks()
    rows = np.repeat(np.arange(len(entry_lists)), pc.list_value_length(entry_lists))
    columns, values = (field.to_numpy() for field in entry_lists.flatten().flatten())
    matrix = SparseMatrix(rows, columns, values, (len(entry_lists), len(terms)))
    return matrix, np.asarray(table["is_positive"])


def train(
    documents: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 4_000,
    max_unlabelled: int = 32_000,
    max_terms: int = 4_096,
) -> ToxicityModel:
    """Train a model, using documents labelled 1 in ``labels`` (``doc_id``, ``toxic``) as positives.

    Training uses at most ``max_positives`` positives and ``max_unlabelled`` of all documents,
    sampled by a hash of ``doc_id``, and selects at most ``max_terms`` terms. ``prior`` is the
    fraction of documents that are toxic. It defaults to the fraction among all labelled documents,
    sampled or not, or 0.1 if none is labelled 0; labels of 0 are not used otherwise.

    Null ids and null labels are ignored, a document with conflicting labels counts as toxic, and
    texts are deduplicated before fitting. With no positive examples, every text scores near 0.
    """
    doc_labels = _get_document_labels(documents, labels)
    examples = _sample_examples(documents, doc_labels, max_positives, max_unlabelled)
    is_positive = F.col("is_positive")
    positives, unlabelled = examples.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    if not positives or not unlabelled:
        return ToxicityModel([], np.zeros(0), -10.0)
    if prior is None:
        (toxic_fraction,) = doc_labels.agg(F.avg("toxic")).first()
        prior = toxic_fraction if toxic_fraction < 1 else _DEFAULT_PRIOR

    examples = ensure_parallelism(examples)
    top_terms = _select_discriminative_terms(
        examples, positives / unlabelled, prior, max_terms
    )
    terms = pa.array(top_terms["term"].to_pylist(), pa.string())
    matrix, positive_mask = _collect_features(examples, terms)
    # Scale by the log-likelihood ratio so regularisation favours well-supported terms to rare ones.
    evidence = top_terms["evidence"].to_numpy()
    scales = np.sqrt(evidence / evidence.max(initial=_MIN_EVIDENCE))
    scaled = matrix._replace(values=matrix.values * scales[matrix.columns])
    weights, bias = pu_learning.fit(scaled, positive_mask, prior)
    return ToxicityModel(terms.to_pylist(), weights * scales, bias)


def score(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with a score from 0 to 1, where 0.5 or more means toxic.

    Each ``text`` is scored in full, without a shuffle. A null or empty text gets the model's lowest
    possible score. All rows are kept, and no other column affects the score.
    """
    terms = pa.array(model.terms, pa.string())

    def score_texts(texts: pa.Array) -> pa.Array:
        margins = _build_features(texts, terms).times(model.weights) + model.bias
        return pa.array(pu_learning.sigmoid(margins))

    return documents.withColumn(output_col, map_text(documents, score_texts, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = get_temp_column_name(documents)
    return (
        score(documents, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
