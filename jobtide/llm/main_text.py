"""Main text extraction from web pages using shallow features of their text blocks.

Based on Kohlschütter, Fankhauser and Nejdl (WSDM 2010): content blocks and their neighbours have
many words and few links. Enclosing elements resolve cases that counts can't, such as long comments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobtide.llm import decision_tree
from jobtide.llm.decision_tree import Tree
from jobtide.llm.html_blocks import Block, describe, parse_blocks
from jobtide.llm.labelled_blocks import build_labelled_pages
from jobtide.llm.tasks import map_text


def train_classifier(pages: Sequence[Sequence[tuple[Block, bool]]]) -> Tree:
    """Fit a decision tree on each page's ``parse_blocks`` output, labelled as main text or not."""
    features = np.concatenate(
        [describe([block for block, _ in page]) for page in pages]
    )
    labels = np.array([is_main for page in pages for _, is_main in page])
    return decision_tree.fit_tree(features, labels)


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Add or replace ``text`` with the main content blocks of the full ``html``, one per line.

    The default classifier is trained on ``build_labelled_pages``. Null, empty and boilerplate-only
    pages produce an empty string. All rows are preserved and no shuffle is needed.
    """
    tree = (
        train_classifier(build_labelled_pages()) if classifier is None else classifier
    )

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        parsed_pages = [parse_blocks(html) for html in html_batch.to_pylist()]
        features = np.concatenate([describe(blocks) for blocks in parsed_pages])
        is_main = iter(decision_tree.predict(tree, features).tolist())
        main_lines = (
            [block.text for block in blocks if next(is_main)] for blocks in parsed_pages
        )
        return pa.array(["\n".join(lines) for lines in main_lines], pa.string())

    return pages.withColumn("text", map_text(pages, extract_batch, "string", "html"))
