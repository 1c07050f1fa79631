"""Test that intermediate results are written only to the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from offblock.sources import scratch


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster.example/shared"}
    )
    assert scratch.new_scratch_path(cluster_session, "lake").startswith(
        "hdfs://cluster.example/shared/lake-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_mock_session(master, {}))


def test_local_mode_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_mock_session("local[2]", {})
    scratch.get_shared_folder(local_session)
    (checkpoint_dir,) = local_session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).parent == tmp_path
