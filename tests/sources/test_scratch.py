from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support.plans import count_nodes
from tripmart.sources import storage
from tripmart.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    get_shared_folder,
)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_folder_and_truncates_lineage(spark):
    materialized_df = materialize(spark.range(10).groupBy().count())
    assert (materialized_df.first()[0], count_nodes(materialized_df, "Range")) == (
        10,
        0,
    )
    assert urlparse(materialized_df.inputFiles()[0]).path.startswith(
        urlparse(get_shared_folder(spark)).path
    )


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_df = materialize(spark.range(1))
    assert [
        storage.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)
    ] == [True, False]


def test_materialize_with_cleanup_keeps_only_final_result(spark):
    intermediates = []
    result_df = materialize_with_cleanup(
        spark,
        lambda: intermediates.append(materialize(spark.range(3)))
        or intermediates[0].limit(2),
    )
    assert result_df.count() == 2 and not storage.exists(
        spark, intermediates[0].inputFiles()[0]
    )


def test_work_folder_is_retained_on_failure(spark, root):
    with pytest.raises(KeyError), storage.own_folder(spark, root) as folder:
        raise KeyError
    assert Path(folder).is_dir()


def test_write_text_does_not_overwrite_existing_file(spark, root):
    storage.write_text(spark, f"{root}/note", "first é")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, f"{root}/note", "second")
    assert storage.read_text(spark, f"{root}/note") == "first é"
