"""Each text operator applied to a folder of tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.llm import bpe, common, line_dedup, mixing, quality_rules, recompression, search, simhash, suffix_dedup, toxicity, url_reputation, warc
from tonkm.sources.workspace import new_run_dir

URL_RULES = [
    url_reputation.UrlRule("allow", "com/"),
    url_reputation.UrlRule("block", "example.com/en/"),
    url_reputation.UrlRule("allow", "www.example.com/en/"),
    url_reputation.UrlRule("block", "net/es/"),
    url_reputation.UrlRule("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url, by the rule list or its host's reputation."""
    return url_reputation.judge_urls(common.pages(spark, tables_dir), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(common.documents(spark, tables_dir))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the learned quality verdict of every document."""
    return quality_rules.judge_quality(common.documents(spark, tables_dir), common.labels(spark, tables_dir)).drop(
        "n_lines", "n_marks", "n_capitals")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix_plan(common.documents(spark, tables_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")


def bpe_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    tokenizer = bpe.read_tokenizer()
    return bpe.decode(bpe.encode(common.documents(spark, tables_dir).select("doc_id", "text"), tokenizer), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a WARC archive in the shared folder, then read back from it."""
    path = warc.write_archive(warc.page_records(common.pages(spark, tables_dir)), new_run_dir(spark, "warc"))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    read = F.when(F.col("type") == "response", F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long")
    return warc.read_archive(spark, path).select(
        number("record_id").alias("page_id"), read.alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. One labelled document in five is held out from learning."""
    docs, held_out = common.documents(spark, tables_dir), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scorer = toxicity.learn(docs, common.labels(spark, tables_dir), ~held_out)
    return toxicity.score_texts(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat an earlier passage of 20 words, and a digest of the others."""
    docs = common.documents(spark, tables_dir).select("doc_id", "text")
    kept = F.coalesce("words_left", F.array_join(common.words_of(F.col("text")), " "))
    return recompression.drop_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document inside strings of 200 bytes that occur elsewhere, and a digest of the others."""
    docs = common.documents(spark, tables_dir).select("doc_id", "text")
    return suffix_dedup.drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("bytes_left", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 20, by BM25."""
    return search.similar_to(common.documents(spark, tables_dir), F.col("doc_id") % 20 == 0)


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, how many of them later documents have too, and a digest of the others."""
    docs = common.documents(spark, tables_dir).select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("lines_left", "text", F.lit("")), 256).alias("kept_sha256"))
