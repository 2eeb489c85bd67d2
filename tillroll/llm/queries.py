"""Each corpus operator over the stored tables below one folder, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.alignment import token_alignment
from tillroll.llm.best_fit import best_fit_pieces
from tillroll.llm.exact_dedup import duplicate_texts
from tillroll.llm.licenses import license_notices
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.packing import default_vocabulary, packed_pieces
from tillroll.llm.pieces import encoded
from tillroll.llm.quality_model import quality_scorer
from tillroll.llm.quality_rules import rule_verdicts
from tillroll.llm.sharding import shuffled_shards
from tillroll.llm.toxicity import toxicity_scorer
from tillroll.llm.warc import archive_round_trip
from tillroll.sources.tables import read_table

#: Least scores of documents that count as good, and as toxic.
GOOD, TOXIC = 0.7, 0.5
SHARDS = 40


def _piece_model() -> str:
    """piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the id that stays of its equal texts."""
    return duplicate_texts(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calibrated quality of every document; a quarter of the labels is held out for measuring."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    score = quality_scorer(docs, read_table(spark, sf_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that a document is toxic; a fifth of the documents is held out for measuring."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    score = toxicity_scorer(docs.filter(~held_out), read_table(spark, sf_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with shards of even row counts."""
    return (shuffled_shards(read_table(spark, sf_dir, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "row_number"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the smallest id of its group of near duplicates."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether they are usual for its language and source."""
    return rule_verdicts(read_table(spark, sf_dir, "documents"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from newly written WARC archives."""
    return archive_round_trip(read_table(spark, sf_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 1024 tokens."""
    return packed_pieces(read_table(spark, sf_dir, "documents"), default_vocabulary())


def whole_documents_packed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document lies in training sequences of at most 1024 tokens that cut only longer documents."""
    return best_fit_pieces(read_table(spark, sf_dir, "documents"), default_vocabulary())


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary align in every document."""
    return token_alignment(read_table(spark, sf_dir, "documents"), default_vocabulary(), _piece_model())


def licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in a document, with its family."""
    return license_notices(read_table(spark, sf_dir, "documents"))


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as sentence-piece ids, checked by decoding them."""
    return encoded(read_table(spark, sf_dir, "documents"), _piece_model())
