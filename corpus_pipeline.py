"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from belay.llm.common import read_rows
from belay.llm.mixing import mix
from belay.llm.near_duplicates import without_near_duplicates
from belay.llm.pieces import Vocabulary, encode_texts, piece_model
from belay.llm.quality import of_good_quality
from belay.llm.toxicity import without_toxic
from belay.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents.

    Null texts are judged as empty ones, repeated rows alike; without labels of both classes all stay.
    """
    return without_toxic(docs, read_rows(spark, sf_dir, "labels"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of low quality.

    Null texts are judged as empty ones, repeated rows alike; without labels of both classes all stay.
    """
    return of_good_quality(docs, read_rows(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Repeated rows are copies too.  Texts without words are near duplicates of nothing.
    """
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks.

    Documents without a source are a source of their own.  Null and empty texts have no words and come
    with their source's whole repetitions only.
    """
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text into piece ids: doc_id, ids.

    A null text has null ids, an empty text none; repeated rows stay.
    """
    return encode_texts(docs, Vocabulary.read(piece_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again by the next stage."""
    docs = read_rows(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
