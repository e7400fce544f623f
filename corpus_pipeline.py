"""From raw documents to a tokenized training mix, in stages that each write their result.

    python -c "import corpus_pipeline as p; p.run(spark, tables_dir)"

Each stage takes what its predecessor kept and is written to the session's shared
folder before the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.llm import bpe, common, mixing, quality_rules, recompression, simhash


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the learned quality rules reject."""
    return quality_rules.keep_good(docs, common.labels(spark, tables_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that an earlier document has; texts without a cut stay as they are."""
    return recompression.drop_repeats(docs).withColumn("text", F.coalesce("words_left", "text")).select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice is there twice."""
    return mixing.mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text: packed 32-bit token ids and their number."""
    return bpe.encode(docs, bpe.read_tokenizer()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = common.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
