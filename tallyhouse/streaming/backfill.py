"""Backfill a streaming job from a stored table in micro-batches.

All backfill state is stored in the job's own folder. Rerunning with the same folder resumes from the last run
and ingests any rows added to the table since then.
"""

import json
import math
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import estimated_bytes
from tallyhouse.sources import files
from tallyhouse.sources.tables import SCHEMAS, table_path
from tallyhouse.streaming.jobs import StreamJob, target_batch_bytes, read_stream

MIN_BATCHES = 3
_MANIFEST_FILE = "_source_files.json"


def _ingested_files(job: StreamJob) -> dict[str, str]:
    """Map each source file already ingested into the inbox to its signature when it was last read."""
    signatures = {}
    for load_dir in files.list_names(job.spark, job.path("inbox")):
        signatures |= json.loads(
            files.read_text(job.spark, job.path("inbox", load_dir, _MANIFEST_FILE))
        )
    return signatures


def _ingest_new_rows(job: StreamJob, source_path: str, min_files: int) -> None:
    """Copy new source rows into the inbox as one incremental load of roughly `min_files` files or more.

    Only new and rewritten source files are read. The load is staged with a manifest of its source files and
    renamed into place once complete, so an interrupted run neither loses nor duplicates it.
    """
    spark, ingested = job.spark, _ingested_files(job)
    changed = {
        path: sig
        for path, sig in files.file_signatures(spark, source_path).items()
        if ingested.get(path) != sig
    }
    if not changed and files.exists(spark, job.path("inbox")):
        return
    source_df = spark.read.schema(SCHEMAS[job.source_table]).parquet(*changed)
    new_df = source_df.withColumn("source_file", F.col("_metadata.file_path"))
    if changed.keys() & ingested.keys():
        new_df = new_df.exceptAll(
            spark.read.schema(new_df.schema).parquet(job.path("inbox", "*"))
        )

    staging_dir = files.ManagedFolder(spark, job.folder, "draft")
    new_df.write.option(
        "maxRecordsPerFile", math.ceil(source_df.count() / min_files)
    ).parquet(staging_dir.path)
    files.create_text(
        spark, posixpath.join(staging_dir.path, _MANIFEST_FILE), json.dumps(changed)
    )
    files.rename(
        spark,
        staging_dir.path,
        job.path("inbox", f"{len(files.list_names(spark, job.path('inbox'))):08d}"),
    )


def backfill(
    job: StreamJob, data_dir: str, min_batches: int = MIN_BATCHES
) -> DataFrame:
    """Run the job on the unprocessed rows of its source table and return its result.

    The streaming file source can't split a file across micro-batches or detect rewrites, so rows are staged in an
    inbox. An append-only folder can instead be streamed directly with `read_stream`.
    """
    spark = job.spark
    inbox_glob = job.path("inbox", "*")
    _ingest_new_rows(job, table_path(data_dir, job.source_table), min_batches)
    inbox_bytes = estimated_bytes(
        spark.read.schema(SCHEMAS[job.source_table]).parquet(inbox_glob)
    )
    # Allow half a batch of headroom, because a batch ends before the file that would exceed the size limit.
    batch_bytes = min(
        target_batch_bytes(spark), math.ceil(inbox_bytes / (min_batches - 0.5))
    )
    job.run(read_stream(spark, inbox_glob, job.source_table, batch_bytes))
    return job.result()
