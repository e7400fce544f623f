"""Streaming ingest of workbook rows with exactly-once staging and publication.

Sheet rows arrive as files in a folder (the decoder's output). A Structured
Streaming query reads them, keeps the rows of pending accepted workbooks
(a stream–static join with the folder listing), names their cells by each
file's headers, and stages them: each micro-batch is written under its own
batch id, overwriting that folder, so a batch replayed after a failure
rewrites the same rows instead of adding them, and the checkpoint records
which source files each batch covered. Restarting with the same checkpoint
resumes after the last committed batch.

Each micro-batch also writes its per-file check counts (row count, bad and
negative cells per measure, mismatched months, blank labels) under the same
batch id. The counts are additive, so when the available input is exhausted
(``availableNow``) the checks read only these small rows, exactly as the
monthly ingest checks a month, and every month that passes is published to the
extract table by dynamic partition overwrite, so a rerun republishes the same
rows rather than appending them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.operators import quality as Q
from tonkm.plans.ingest import pending_files
from tonkm.schema import WORKBOOK_ROWS_SCHEMA
from tonkm.sources import workbooks as W
from tonkm.sources.extracts import extract_months, read_extracts, write_extracts
from tonkm.sources.workspace import path_exists


FILES_PER_BATCH = 64  # bounds a micro-batch when a large backlog waits


def not_published_here(done_facts: DataFrame | None, spark: SparkSession, extract_path: str) -> DataFrame | None:
    """Months done elsewhere. Months this stream published stay open, so that late rows reach them."""
    if done_facts is None or not path_exists(spark, extract_path):
        return done_facts
    # A list of months, not a frame: the files behind it are about to be replaced.
    published = [r.month for r in extract_months(read_extracts(spark, extract_path)).collect()]
    return extract_months(done_facts).where(~F.col("month").isin(published))


def stage_rows(spark: SparkSession, source: str, files: DataFrame, done_facts: DataFrame | None,
               staging: str, checkpoint: str, cfg: IngestConfig = IngestConfig(),
               source_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Run the stream over what is available in ``source`` and stage decoded rows."""
    positions = W.header_positions(pending_files(files, done_facts, cfg))
    reader = spark.readStream.schema(WORKBOOK_ROWS_SCHEMA)
    if source_glob:
        reader = reader.option("pathGlobFilter", source_glob)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    decoded = W.decode_rows(reader.parquet(source), positions)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(f"{staging}/rows/batch={batch_id}")
        Q.cell_counts(batch).write.mode("overwrite").parquet(f"{staging}/counts/batch={batch_id}")
        batch.unpersist()

    query = (
        decoded.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def staged_rows(spark: SparkSession, staging: str) -> DataFrame:
    """Every staged decoded row, each once (replayed batches overwrite their folder)."""
    return spark.read.parquet(f"{staging}/rows").drop("batch")


def staged_counts(spark: SparkSession, staging: str) -> DataFrame:
    """Check counts per file, summed over the staged micro-batches."""
    return Q.add_counts(spark.read.parquet(f"{staging}/counts").drop("batch"))


def publish(spark: SparkSession, files: DataFrame, done_facts: DataFrame | None, staging: str,
            extract_path: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Check staged months and publish the valid ones; return their typed rows with row_id.

    The checks read only the per-batch counts; staged rows are read for the
    months that pass.
    """
    decoded = staged_rows(spark, staging)
    pending = pending_files(files, done_facts, cfg)
    stats = Q.stats_from_counts(staged_counts(spark, staging), pending)
    status = Q.ingest_status(stats, cfg)
    valid = status.where(F.col("status") == "written").select(F.col("month").alias("file_month"))
    typed = W.typed_rows(decoded.join(F.broadcast(valid), "file_month", "left_semi"))
    write_extracts(typed.drop("row_id", "file_month"), extract_path)
    return typed.drop("file_month")


def streaming_ingest(spark: SparkSession, source: str, files: DataFrame, done_facts: DataFrame | None,
                     out_dir: str, cfg: IngestConfig = IngestConfig(), source_glob: str | None = None,
                     max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stage what has arrived, publish valid months, and return their rows.

    ``out_dir`` holds ``checkpoint/``, ``staging/`` and ``extracts/``; call
    again with the same folder to resume after a stop. A month that this folder's
    stream published is published again as a whole when more of its rows arrive,
    also if ``done_facts`` has it by then.
    """
    staging = f"{out_dir}/staging"
    done_facts = not_published_here(done_facts, spark, f"{out_dir}/extracts")
    stage_rows(spark, source, files, done_facts, staging, f"{out_dir}/checkpoint", cfg,
               source_glob, max_files_per_trigger)
    if not path_exists(spark, staging):
        return spark.createDataFrame([], _result_schema())
    return publish(spark, files, done_facts, staging, f"{out_dir}/extracts", cfg)


def _result_schema() -> str:
    from tonkm.schema import EXTRACT_SCHEMA
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EXTRACT_SCHEMA.fields)
    return f"row_id bigint, {cols}"
