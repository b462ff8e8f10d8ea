"""The operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import captures, credentials, decontaminate, filter_audit, language_model, line_dedup, main_text, packing, quality, search, shingle_join, tokens, transducer
from barsmith.llm.frames import read_table
from barsmith.llm.labelled_layouts import labelled_pages
from barsmith.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def _held_out(one_in: int) -> F.Column:
    """A fixed share of documents that training never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % one_in == 0, F.lit(False))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts, forms, comments and markup."""
    model = main_text.train_extractor(labelled_pages())
    found = main_text.extract_main_text(read_table(spark, tables_dir, "pages"), model)
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, in whole numbers."""
    component = lambda x: F.floor(x.cast("double") * 1024)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", F.transform("embedding", component).alias("values"))
    return search.top_k(vectors, vectors.where("vec_id % 100 = 0"), 10)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives, and their records as the merged index of those archives has them."""
    path = work_dir(spark, "archives")
    captures.write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    index = captures.capture_index(spark, path)
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in verbatim passages of benchmark items, and which items those are."""
    found = decontaminate.find_matches(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    items = decontaminate.item_list()
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every tokenized document stands in the packed training sequences."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = tokens.token_pieces(read_table(spark, tables_dir, "documents"), file)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack_sequences(pieces)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.train_quality(documents, read_table(spark, tables_dir, "labels").where(~_held_out(5)))
    scored = quality.score_quality(documents.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select("doc_id", _held_out(5).alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document: clear patterns, and linked parts of credentials."""
    found = credentials.find_credentials(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_assign", "n_access", "n_hex", F.sha2(credentials.span_list("clear_spans"), 256).alias("base_sha256"),
                        credentials.span_list("spans").alias("spans"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return shingle_join.jaccard_components(read_table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a language model trained on nine tenths of them."""
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~_held_out(10))
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that stand in earlier documents, up to two edits."""
    found = line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", F.col("cleaned").alias("text"), "removed_lines")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each language, for every order in which they could run."""
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    documents = filter_audit.failed_filters(read_table(spark, tables_dir, "documents")).join(labels, "doc_id", "left")
    filters = {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("capitals"), "D": F.col("symbols"), "E": F.col("copy")}
    return filter_audit.filter_orders(documents, filters, F.col("lang"), F.col("good"), F.col("toxic"))


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = transducer.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file)
    encoded = encoded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return transducer.decode_ids(encoded, file).select("row.doc_id", "row.n_tokens", "row.ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
