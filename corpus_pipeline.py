"""From raw documents to packed training sequences.

Toxic documents go first, then those of low quality, then all but one of equal
and of nearly equal texts; what stays is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.exact_dedup import without_duplicates
from tillroll.llm.near_dedup import without_near_duplicates
from tillroll.llm.packing import default_vocabulary, packed_pieces
from tillroll.llm.quality_model import quality_scorer
from tillroll.llm.queries import GOOD, TOXIC
from tillroll.llm.scratch import stored
from tillroll.llm.toxicity import toxicity_scorer
from tillroll.session import apply_defaults
from tillroll.sources.tables import read_table

#: Documents that share so many percent of their shingles add too little to train on both.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    A null or empty text has a score like any other; repeated rows are judged alike.
    """
    apply_defaults(spark)
    return docs.filter(toxicity_scorer(docs, read_table(spark, sf_dir, "labels"))("text") < TOXIC)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts.

    A null or empty text has a score like any other; repeated rows are judged alike.
    """
    apply_defaults(spark)
    return docs.filter(quality_scorer(docs, read_table(spark, sf_dir, "labels"))("text") >= GOOD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: that with the largest id. Null counts as empty."""
    apply_defaults(spark)
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id. Texts without words all stay."""
    apply_defaults(spark)
    return without_near_duplicates(docs, percent=NEAR_PERCENT)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences. A null or empty text has one id, the end of the document."""
    apply_defaults(spark)
    return packed_pieces(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
