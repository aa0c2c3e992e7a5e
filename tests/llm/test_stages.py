import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df
from tests.support.compare import collect_values
from tripmart.llm.stages import resume_stages, run_stages
from tripmart.sources import storage
from tripmart.sources.scratch import materialize


def add_documents(spark, data_dir, *texts):
    make_documents_df(spark, list(texts)).write.mode("append").parquet(
        str(data_dir / "documents.parquet")
    )


def make_append_stage(suffix, calls):
    def append_suffix(spark, docs, data_dir):
        calls.append(suffix)
        return docs.withColumn("text", F.concat("text", F.lit(suffix)))

    return suffix, append_suffix


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn(
            "text",
            F.when(F.col("doc_id") == 0, "half").otherwise(F.raise_error("stopped")),
        )

    add_documents(spark, tmp_path, "x", "y")
    calls, work_dir = [], str(tmp_path / "work")
    first_stage = make_append_stage("a", calls)
    second_stage = make_append_stage("b", calls)
    with pytest.raises(PySparkException, match="stopped"):
        resume_stages(
            spark, str(tmp_path), [first_stage, ("b", failing_stage)], work_dir
        )
    for _ in range(2):
        assert collect_values(
            resume_stages(spark, str(tmp_path), [first_stage, second_stage], work_dir),
            "text",
        ) == ["xab", "yab"]
    assert calls == ["a", "b"]


def test_changed_stage_order_or_corpus_invalidates_checkpoints(spark, tmp_path):
    def run_and_collect_texts(*suffixes):
        stages = [make_append_stage(suffix, []) for suffix in suffixes]
        return collect_values(
            resume_stages(spark, str(tmp_path), stages, str(tmp_path / "work")), "text"
        )

    add_documents(spark, tmp_path)
    assert run_and_collect_texts("a", "b") == []
    add_documents(spark, tmp_path, "x")
    assert (run_and_collect_texts("a", "b"), run_and_collect_texts("b", "a")) == (
        ["xab"],
        ["xba"],
    )
    add_documents(spark, tmp_path, "y")
    assert run_and_collect_texts("a", "b") == ["xab", "yab"]


def test_scratch_tables_are_deleted_before_next_stage(spark, tmp_path):
    scratch_files = []

    def materializing_stage(spark, docs, data_dir):
        assert not any(storage.exists(spark, path) for path in scratch_files)
        materialized_df = materialize(docs)
        scratch_files.extend(materialized_df.inputFiles())
        return materialized_df

    add_documents(spark, tmp_path, "x")
    assert collect_values(
        run_stages(
            spark,
            str(tmp_path),
            [("one", materializing_stage), ("two", materializing_stage)],
        ),
        "text",
    ) == ["x"]
    assert scratch_files
