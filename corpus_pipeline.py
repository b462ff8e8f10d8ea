"""From raw documents to packed training sequences, one operator after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before it
kept. ``run`` writes every stage's result as Parquet and reads it back for the next, so a failed
run repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import decontaminate, line_dedup, packing, quality, shingle_join, tokens
from barsmith.llm.frames import read_table, stored
from barsmith.llm.jobs import TOKENIZER


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line classifier, trained on the labelled ones, rejects."""
    model = quality.train_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that stand in earlier documents out of the texts.

    Copies and near copies, found while their texts are whole, keep the lines that they share with their
    original: cut down to what is new in them, the next stage would not find them. Lines don't go because
    only a copy has them.
    """
    alike = shingle_join.jaccard_components(docs).select("doc_id", "component_id")
    cleaned = line_dedup.remove_repeated_lines(docs, alike=alike)
    row = F.col("row").withField("text", F.col("cleaned"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("cleaned").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies, compared without the repeated lines around their texts."""
    return shingle_join.first_of_each_component(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences; ``ids`` are the tokens of each piece."""
    return packing.pack_sequences(tokens.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
