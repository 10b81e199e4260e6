"""The checkpoint folder: taken from the session, invented only in local mode."""

from types import SimpleNamespace

import pytest

from ovenlytics import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


def _fake(master, values=()):
    ctx = SimpleNamespace(master=master, dirs=[])
    ctx.setCheckpointDir = ctx.dirs.append
    return SimpleNamespace(conf=_Conf(values), sparkContext=ctx)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.ensure_checkpoint_dir(_fake("yarn"))


def test_named_folder_is_used_as_is():
    fake = _fake("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert session.ensure_checkpoint_dir(fake) == "hdfs:///shared/ckpt"
    assert fake.sparkContext.dirs == ["hdfs:///shared/ckpt"]


def test_local_mode_gets_a_private_folder():
    fake = _fake("local[4]")
    path = session.ensure_checkpoint_dir(fake)
    assert path and fake.conf.get("spark.checkpoint.dir") == path
