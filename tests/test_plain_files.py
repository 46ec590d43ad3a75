"""Tests for publishing explicitly named files, individually and as a file set. All data is synthetic."""

import uuid

import pandas as pd
import pytest

from rulescreen import schemas
from rulescreen.plans.stores import export_wide_shards
from rulescreen.session import clone_session
from rulescreen.sources import disposal, folders
from rulescreen.sources.journal import CommitLog, WriteConflict
from rulescreen.sources.plain_files import FileSet, read_files, write_files
from tests.builders import (
    inject_before_first_call,
    day,
    make_df,
    list_dir_names,
    simulate_new_run,
    stop,
    write_lines,
    write_table,
)


def files(spark, **contents):
    return make_df(
        spark,
        [(name, f"{text}\n") for name, text in contents.items()],
        "file_name string, content string",
    )


def read_dir_contents(directory):
    return {path.name: path.read_text().strip() for path in directory.iterdir()}


@pytest.fixture
def published(spark, tmp_path):
    file_set = FileSet(spark, f"{tmp_path}/set")
    file_set.replace(files(spark, a="old", b="old", c="old"))
    return file_set


@pytest.fixture
def mount(spark, tmp_path):
    """Return a session and a ViewFS URI that resolves only through that session's Hadoop configuration."""
    mount_table = f"m{uuid.uuid4().hex}"
    (tmp_path / "behind").mkdir()
    mount_conf = {
        f"fs.viewfs.mounttable.{mount_table}.link./shared": (
            tmp_path / "behind"
        ).as_uri()
    }
    return clone_session(spark, mount_conf), f"viewfs://{mount_table}/shared"


def test_special_file_names_and_binary_content_round_trip(spark, tmp_path):
    names = [
        f"{stem}.bin"
        for stem in (
            "ÖL",
            "a b",
            "%41+",
            "_x",
            ".y",
            "<*>?[{",
            "k=v",
            "#",
            "a\\b",
            "é" * 100,
        )
    ]
    rows = [
        (name, bytes(range(index, 256)) + b"END") for index, name in enumerate(names)
    ]
    write_files(
        spark.createDataFrame(rows, "file_name string, content binary"),
        str(tmp_path),
        ending="END",
    )
    assert sorted(
        (path.name, path.read_bytes()) for path in tmp_path.iterdir()
    ) == sorted(rows)
    assert sorted(
        read_files(spark, str(tmp_path), ".bin", with_hidden=True).collect()
    ) == sorted(rows)


@pytest.mark.parametrize(
    ("name", "content"),
    [("../escape", "x\n"), ("..", "x\n"), (None, "x\n"), ("a", "unended")],
)
def test_invalid_file_fails_entire_write(spark, tmp_path, name, content):
    files_df = make_df(
        spark, [("fine", "x\n"), (name, content)], "file_name string, content string"
    )
    with pytest.raises(Exception, match="unusable|ending"):
        write_files(files_df, str(tmp_path))
    assert list_dir_names(tmp_path) == []


def test_file_set_removes_dropped_files_and_preserves_unmanaged_files(
    spark, published, tmp_path
):
    write_lines(tmp_path / "set" / "notes", "mine")
    published.update(files(spark, d="new"), dropped=files(spark, c=""))
    assert read_dir_contents(tmp_path / "set") == {
        "a": "old",
        "b": "old",
        "d": "new",
        "notes": "mine",
    }
    published.replace(files(spark, a="new"))
    assert read_dir_contents(tmp_path / "set") == {"a": "new", "notes": "mine"}
    published.replace(files(spark))
    assert read_dir_contents(tmp_path / "set") == {"notes": "mine"}
    assert not list(tmp_path.rglob(disposal.ARCHIVE_DIR))


@pytest.mark.parametrize("step", ["commit", "second move", "drop"])
def test_interrupted_replace_is_noop_before_commit_and_rolls_forward_after(
    spark, published, tmp_path, monkeypatch, step
):
    allowed_moves = iter([folders.move_over])
    failure_patches = {
        "commit": (CommitLog, "publish", stop),
        "second move": (
            folders,
            "move_over",
            lambda *args: next(allowed_moves, stop)(*args),
        ),
        "drop": (disposal, "dispose", stop),
    }
    simulate_new_run(monkeypatch)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*failure_patches[step])
        published.replace(files(spark, a="new", d="new"))
    assert set(read_dir_contents(tmp_path / "set")) >= {"a", "b", "c"}

    simulate_new_run(monkeypatch)
    FileSet(spark, published.folder).finish()
    if step == "commit":
        assert read_dir_contents(tmp_path / "set") == dict.fromkeys("abc", "old")
        published.replace(files(spark, a="new", d="new"))
    assert read_dir_contents(tmp_path / "set") == dict.fromkeys("ad", "new")
    assert sorted(
        path.stem for path in tmp_path.glob("_set.records/_archive/*/?.archived")
    ) == ["b", "c"]


def test_later_concurrent_commit_fails_without_changing_files(
    spark, published, tmp_path, monkeypatch
):
    concurrent_writer = FileSet(spark, published.folder)
    inject_before_first_call(
        monkeypatch,
        CommitLog,
        "publish",
        lambda: concurrent_writer.replace(files(spark, rival="first")),
    )
    with pytest.raises(WriteConflict, match="Another job"):
        published.replace(files(spark, a="second"))
    assert read_dir_contents(tmp_path / "set") == {"rival": "first"}


def test_dispose_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="inside"):
        disposal.dispose(
            spark, f"{tmp_path}/inner", "../outer", disposal.new_write_id()
        )


def test_file_sets_publish_to_viewfs_subdirectory_and_mount_root(mount, tmp_path):
    spark, mount_uri = mount
    shards_path = write_table(
        tmp_path / "cells.parquet",
        [("a", "2020-01", 1, [1, 0.5, 1, 1.25])],
        schemas.MONTHLY_SHARDS_SCHEMA,
    )
    export_wide_shards(spark, shards_path, f"{mount_uri}/export")
    assert (
        pd.read_parquet(
            tmp_path / "behind" / "export" / "shards" / "shard-0.parquet"
        ).loc["2020-01", "a"]
        == 1.25
    )
    for name in "ab":
        FileSet(spark, mount_uri).replace(files(spark, **{name: "text"}))
    assert list_dir_names(tmp_path / "behind") == ["_records", "b", "export"]
