"""Encode documents as BPE token ids and decode them back to text."""

from __future__ import annotations

import hashlib
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.arrays import to_list_array
from jobtide.llm.tasks import map_text, map_values
from jobtide.llm.vocabulary import Vocabulary


@lru_cache(maxsize=1)
def _load_vocabulary(content: bytes) -> Vocabulary:
    """Load the vocabulary once per Python worker, so its tasks share the automaton and word cache."""
    return Vocabulary(content)


def _broadcast_vocabulary(
    spark: SparkSession, vocabulary_path: str
) -> Broadcast[bytes]:
    """Broadcast the vocabulary so executors don't need the file. Its size is corpus-independent."""
    return spark.sparkContext.broadcast(Path(vocabulary_path).read_bytes())


def encode(
    documents_df: DataFrame, vocabulary_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids``, ``n_tokens`` and ``ids_sha256`` without a shuffle.

    The ids match those of the ``tokenizers`` library for the JSON file at ``vocabulary_path``,
    with no special tokens added. ``ids_sha256`` is the checksum of the ids as little-endian
    unsigned 32-bit integers. ``with_decoded`` also adds the output of ``decode`` in the same pass.

    Null or empty text yields no ids. Runtime is linear in text length, even for one long word. All
    rows are preserved, including duplicates, and existing columns with the same names are replaced.
    """
    vocabulary_broadcast = _broadcast_vocabulary(
        documents_df.sparkSession, vocabulary_path
    )
    fields = {"n_tokens": "bigint", "ids": "array<int>", "ids_sha256": "string"}
    if with_decoded:
        fields["decoded"] = "string"

    def encode_texts(texts: pa.Array) -> pa.Array:
        vocabulary = _load_vocabulary(vocabulary_broadcast.value)
        packed_ids = [vocabulary.encode(text) for text in texts.to_pylist()]
        token_counts = np.array([len(ids) // 4 for ids in packed_ids], np.int64)
        ids = to_list_array(np.frombuffer(b"".join(packed_ids), "<i4"), token_counts)
        columns = [
            token_counts,
            ids,
            pa.array([hashlib.sha256(row).hexdigest() for row in packed_ids]),
        ]
        if with_decoded:
            columns.append(vocabulary.decode(ids))
        return pa.StructArray.from_arrays(columns, list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encoded_df = documents_df.withColumn(
        "ids", map_text(documents_df, encode_texts, schema)
    )
    return encoded_df.withColumns({name: F.col("ids")[name] for name in fields})


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``, including special tokens.

    Null and unknown ids are skipped, a null list yields an empty string, and invalid UTF-8 bytes
    become U+FFFD. If the vocabulary has no decoder, token names are joined with spaces.
    """
    vocabulary_broadcast = _broadcast_vocabulary(
        encoded_df.sparkSession, vocabulary_path
    )

    def decode_ids(sequences: pa.Array) -> pa.Array:
        return _load_vocabulary(vocabulary_broadcast.value).decode(sequences)

    return encoded_df.withColumn(
        "decoded", map_values(encoded_df, decode_ids, "string", F.col("ids"))
    )
