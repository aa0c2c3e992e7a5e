"""Run a pipeline of stages over a corpus, checkpointing each stage so that long runs can be resumed."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.corpus import read_corpus_table
from tripmart.sources import storage
from tripmart.sources.scratch import materialize_with_cleanup, new_scratch_name

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_COMPLETION_MARKER = "finished.json"


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run `stages` on the documents in `data_dir`, deleting each stage's intermediate data as soon as it ends."""
    docs = read_corpus_table(spark, data_dir)
    for _, stage in stages:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, data_dir))
    return docs


def resume_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage], work_dir: str
) -> DataFrame:
    """Like `run_stages`, but checkpoint each stage's output in `work_dir` and skip stages already completed.

    A stage's completion marker is keyed by the input files' paths, sizes and modification times, and by the stage
    names up to that point. Changing the corpus or the stage order therefore triggers recomputation; changing
    settings requires a new `work_dir`. Each attempt writes to its own directory, which is never overwritten or
    deleted.
    """
    docs = read_corpus_table(spark, data_dir)
    checkpoint_dir = storage.join(work_dir, f"corpus_{_fingerprint_files(docs)}")
    for name, stage in stages:
        checkpoint_dir = storage.join(checkpoint_dir, name)
        marker_path = storage.join(checkpoint_dir, _COMPLETION_MARKER)
        if storage.exists(spark, marker_path):
            log.info("Stage %s was finished by an earlier run", name)
        else:
            attempt = new_scratch_name("rows")
            output = materialize_with_cleanup(
                spark,
                partial(stage, spark, docs, data_dir),
                storage.join(checkpoint_dir, attempt),
            )
            metadata = {
                "attempt": attempt,
                "rows": output.count(),
                "schema": output.schema.jsonValue(),
            }
            storage.write_text(spark, marker_path, json.dumps(metadata))
        metadata = json.loads(storage.read_text(spark, marker_path))
        output_path = storage.join(checkpoint_dir, metadata["attempt"])
        log.info("Stage %s left %d rows in %s", name, metadata["rows"], output_path)
        docs = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            output_path
        )
    return docs


def _fingerprint_files(table: DataFrame) -> str:
    """Return a fingerprint that changes when a file with rows is added, removed or rewritten. Reads no data columns."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return (
        files.agg(F.hex(F.zeroifnull(F.bit_xor(F.xxhash64(*files.columns)))))
        .first()[0]
        .lower()
    )
