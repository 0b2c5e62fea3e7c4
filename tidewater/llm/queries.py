"""Corpus operators applied to whole tables: each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language_id, quality_rules
from tidewater.llm.html_text import extract_main_text
from tidewater.llm.language_sources import languages_by_source
from tidewater.llm.lexical_search import rank_documents
from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.packing import pack_pieces, token_pieces
from tidewater.llm.passage_dedup import drop_repeated_passages
from tidewater.llm.piece_ids import encode_pieces
from tidewater.llm.quality_network import score_quality, train_from_labels
from tidewater.llm.secrets import find_secrets, span_text
from tidewater.llm.simhash import near_duplicate_groups
from tidewater.llm.vector_search import top_k
from tidewater.sources.tables import read_table

# Vocabularies in the folder that TOKENIZER_DIR names.
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# What tokens, documents and attention cost count when a sequence is chosen for a piece.
PACKING_WEIGHTS = (1.0, 0.3, 0.3)


def held_out(folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one fold of ``folds``, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, against all others."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document because an earlier document has them, with a digest of the rest."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by profiles learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train_from_documents(docs.where(~held_out(4, 2)))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by a network trained on two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1))
    scored = score_quality(docs, train_from_labels(docs, labels))
    return scored.select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of each document, a basic check of them, and the learned rules' verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_from_labels(docs, read_table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality_rules.with_text_counts(docs).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules)).alias("kept"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each document piece in training sequences of 2048 tokens, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, tokenizer_path(PACKING_TOKENIZER), max_tokens=2048)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_tokens=2048, weights=PACKING_WEIGHTS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document: counts of the three basic kinds, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    basic = ("assign", "access", "hex")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    digest = F.sha2(span_text(of_kinds(*basic)).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document: how many, a checksum, and whether decoding gives the text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_ids"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("exact").alias("round_trip"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed per document because an earlier one has the passage, with a digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), window=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def language_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages found in the documents of each source, to spot mislabelled sources."""
    return languages_by_source(read_table(spark, tables_dir, "documents"))
