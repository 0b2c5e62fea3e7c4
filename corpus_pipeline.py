"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all that the stage before
kept and returns a table with the columns of ``documents``; the last returns
packed token pieces.  ``run`` applies them in order and writes every stage's
result once, so a lost executor never reaches back past the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import drop_repeated_lines
from tidewater.llm.packing import pack_pieces, token_pieces
from tidewater.llm.quality_network import score_quality, train_from_labels
from tidewater.llm.queries import PACKING_TOKENIZER, PACKING_WEIGHTS, tokenizer_path
from tidewater.llm.secrets import find_secrets, masked
from tidewater.llm.simhash import keep_one_of_each_group
from tidewater.llm.staging import stored
from tidewater.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality network, trained on the labelled ones, scores 0.5 or more."""
    network = train_from_labels(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, network).where("score >= 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that an earlier document has."""
    return _with_length(drop_repeated_lines(docs).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each_group(docs, shingle_words=4, max_bits=4).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each secret by its kind in brackets."""
    found = find_secrets(docs)
    return _with_length(found.withColumn("text", masked(F.col("text"), F.col("secrets"))).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens; ``ids`` holds each piece's tokens."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_path(PACKING_TOKENIZER), max_tokens=2048)
    return pack_pieces(pieces, max_tokens=2048, weights=PACKING_WEIGHTS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
