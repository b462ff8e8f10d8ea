"""Main text of web pages, by a conditional random field over the leaf blocks of each page.

Every block is described by the elements around it and by its text: length, share of links,
punctuation. The field is trained on labelled pages and labels a page's blocks as a sequence, so a
short line between paragraphs of the article stays with them (Viterbi decoding).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import crf
from barsmith.llm.frames import whole_rows
from barsmith.llm.page_blocks import GROUPS, Block, leaf_blocks

_PARENTS = ("p", "li", "div", "td", "a", "h1", "h2")


def block_features(blocks: list[Block]) -> np.ndarray:
    around = np.array([block.around for block in blocks], np.int64)
    size = np.array([len(block.text) for block in blocks], float)
    words = np.array([block.text.count(" ") + 1 for block in blocks], float)
    texts = [block.text for block in blocks]
    return np.column_stack([
        (around[:, None] >> np.arange(GROUPS)) & 1,
        [[block.parent == tag for tag in _PARENTS] for block in blocks],
        np.log1p(words) / 3, words > 12, words < 4,
        np.array([block.linked for block in blocks]) / size,
        [text[-1] in ".!?\"”»" for text in texts],
        ["©" in text for text in texts],
        np.ones(len(blocks)),
    ]).astype(np.float32)


def train_extractor(pages: Iterable[tuple[str, str]]) -> crf.ChainModel:
    """Learn from pairs of a page and its main text or main HTML.

    A block counts as main text if it is also a block of the second part.
    """
    blocks, lengths, labels = [], [], []
    for page, main in pages:
        kept = {block.text for block in leaf_blocks(main)} | {" ".join(line.split()) for line in main.split("\n")}
        found = leaf_blocks(page)
        if found:
            blocks += found
            lengths.append(len(found))
            labels += [int(block.text in kept) for block in found]
    return crf.train(block_features(blocks), np.array(lengths), np.array(labels), steps=400)


def main_texts(pages: list[str], model: crf.ChainModel) -> list[str]:
    """The main blocks of each page, joined by line ends."""
    blocks = [leaf_blocks(page) for page in pages]
    flat = [block for page in blocks for block in page]
    if not flat:
        return [""] * len(pages)
    lengths = np.array([len(page) for page in blocks])
    full = lengths > 0
    kept = iter(model.decode(block_features(flat), lengths[full]).tolist())
    return ["\n".join([block.text for block in page if next(kept)]) for page in blocks]


def extract_main_text(pages: DataFrame, model: crf.ChainModel, html: str = "html") -> DataFrame:
    """Each page as struct ``row`` with its ``main_text``; empty for null, empty and textless pages."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 200):
                part = batch.slice(first, 200)
                texts = main_texts([page or "" for page in part.column("row").field(html).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], ["row", "main_text"])

    rows = whole_rows(pages).select("row", F.lit("").alias("main_text"))
    return rows.mapInArrow(extract, rows.schema)
