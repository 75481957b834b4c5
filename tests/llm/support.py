"""Synthetic text and small DataFrames for testing the training-data operators."""

import random
import string

from pyspark.sql import functions as F

from jobtide.operators.frames import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  THE\u00a0end\u3000I'LL\x1c\x00say\x85 ΟΔΟΣ İstanbul e\u0301 ﬁ ①²",
    "한국어 中文 😀👩\u200d👩\u200d👧 العربية \U0001e4d0 \ua7cb",
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "id count score cell draw block data version start _ _slice probability ids".split()
)


def generate_text(num_words, seed):
    """Generate random words, varied enough to avoid accidental overlap between texts."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    words = (
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    )
    return " ".join(words)


def make_near_duplicate(text, num_edits, seed):
    """Return a copy of ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of document IDs and text."""
    return literal_table(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}
