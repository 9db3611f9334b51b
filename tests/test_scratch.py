"""Test that intermediate tables use the shared checkpoint directory and are deleted after use."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from faunalake.scratch import materialize, new_scratch_path, short_lived_stages
from faunalake.session import run_concurrently
from faunalake.sources import files


def make_session_stub(master, conf):
    """Stub a session for scratch path resolution, since a real one cannot change its master."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path = new_scratch_path(cluster_session, "trial")
    second_path = new_scratch_path(cluster_session, "trial")
    assert first_path.startswith("hdfs:///shared/trial-") and first_path != second_path


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    assert Path(
        new_scratch_path(make_session_stub("local[2]", {}), "trial")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_session_stub("yarn", {}), "trial")


def test_short_lived_stages_deletes_only_tables_materialized_in_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_stages():
        temp_dfs = run_concurrently(
            spark, lambda n: materialize(spark.range(n)), [1, 2]
        )
        paths = [path for df in temp_dfs.values() for path in df.inputFiles()]
        assert paths and all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert retained_df.count() == 3
