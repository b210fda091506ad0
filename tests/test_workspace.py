"""Tests that intermediate tables are written to the configured shared folder, with no local fallback on a cluster."""

from types import SimpleNamespace

import pytest

from policyframe.session import map_concurrently
from policyframe.workspace import (
    SHARED_FOLDER_SETTING,
    list_paths,
    materialize,
    shared_folder,
    temporary_tables,
)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    def write_temp_table(_=None):
        return materialize(spark.range(1), "numbers").inputFiles()[0]

    existing_file = write_temp_table()
    with temporary_tables():
        scoped_files = [
            write_temp_table(),
            *map_concurrently(spark, write_temp_table, range(2)),
        ]
    assert [
        bool(list_paths(spark, file)) for file in (existing_file, *scoped_files)
    ] == [True, False, False, False]
