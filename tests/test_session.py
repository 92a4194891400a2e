"""Where jobs keep their output when the caller names no folder."""

from __future__ import annotations

import os

import pytest

from revtide.session import checkpoint_root, run_folder


class _Opt:
    def __init__(self, value):
        self.value = value

    def isDefined(self):
        return self.value is not None

    def get(self):
        return self.value


class _Context:
    """Stands in for a SparkContext without a checkpoint directory."""

    def __init__(self, master):
        self.master = master
        self.dir = None
        outer = self

        class _Scala:
            def getCheckpointDir(self):
                return _Opt(outer.dir)

        class _Java:
            def sc(self):
                return _Scala()

        self._jsc = _Java()

    def setCheckpointDir(self, d):
        self.dir = d + "/context-id"


class _Conf:
    def get(self, key, default=None):
        return default


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_configured_folder_is_used(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert run_folder(spark, "job").startswith(root + "/revtide-runs/job-")


def test_local_session_without_folder_gets_a_temporary_one():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert root.endswith("/context-id") and os.path.isdir(os.path.dirname(root))


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
