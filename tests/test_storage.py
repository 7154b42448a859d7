"""Attempt-unique writes that appear under their final name only when complete."""

import os

import pytest

from genowatch.operators import storage


def test_atomic_writer_commits_and_aborts(scratch_dir):
    target = os.path.join(scratch_dir, "a", "b", "out.txt")
    with storage.AtomicWriter(target) as w:
        w.write("hello ")
        w.write(b"world")
        assert not os.path.exists(target)
    assert open(target, encoding="utf-8").read() == "hello world" and w.bytes_written == 11
    with pytest.raises(RuntimeError):
        with storage.AtomicWriter(target) as w:
            w.write("partial")
            raise RuntimeError("task lost")
    assert open(target, encoding="utf-8").read() == "hello world"
    assert os.listdir(os.path.dirname(target)) == ["out.txt"]


def test_file_uris_and_helpers(scratch_dir):
    uri = "file://" + os.path.join(scratch_dir, "x.txt")
    with storage.AtomicWriter(uri) as w:
        w.write("x")
    assert storage.exists(uri) and storage.exists("file:" + os.path.join(scratch_dir, "x.txt"))
    with storage.open_read(os.path.join(scratch_dir, "x.txt")) as fh:
        assert fh.read() == b"x"
    assert not storage.exists(uri + ".missing")
