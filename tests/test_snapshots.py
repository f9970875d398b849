"""Tables with versions: whole changes, kept history, odd partition names."""

import os

import pytest

from letralake.sinks.snapshots import SnapshotTable, VersionConflict

DDL = "v int, ano int, uf string"


def _rows(spark, *rows):
    return spark.createDataFrame(rows, DDL)


def _read(table, version=None):
    return sorted((tuple(r) for r in table.read(DDL, version).collect()), key=str)


def test_versions_replace_and_update(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/t", ("ano", "uf"))
    assert table.read(DDL) is None and table.versions() == []
    first = [(1, 2020, "SP"), (2, 2020, "a/b %2F="), (3, None, None), (4, 2021, "é")]
    table.replace(_rows(spark, *first))
    assert _read(table) == sorted(first, key=str)
    outdated = table.folders_of(table.read(DDL).where("uf LIKE 'a/b%' OR uf IS NULL"))
    assert len(outdated) == 2
    kept = table.folders_of(table.read(DDL).where("uf = 'SP'"))
    table.update(_rows(spark, (5, 2020, "a/b %2F=")), outdated)
    second = [(1, 2020, "SP"), (4, 2021, "é"), (5, 2020, "a/b %2F=")]
    assert _read(table) == sorted(second, key=str)
    # Untouched partitions are the same files.
    assert table.folders_of(table.read(DDL).where("uf = 'SP'")) == kept
    table.replace(_rows(spark))
    assert _read(table) == [] and _read(table, 1) == sorted(first, key=str) and _read(table, 2) == sorted(second, key=str)


def test_a_run_that_stops_changes_nothing(spark, scratch, monkeypatch):
    table = SnapshotTable(spark, f"{scratch}/t")
    table.replace(_rows(spark, (1, 1, "x")))

    def stop(folders):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(table, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.replace(_rows(spark, (2, 2, "y")))
    assert _read(table) == [(1, 1, "x")]
    with monkeypatch.context() as patched:  # two runs that saw the same newest version
        patched.setattr(table, "versions", lambda: [])
        with pytest.raises(VersionConflict):
            table.replace(_rows(spark, (3, 3, "z")))
    assert _read(table) == [(1, 1, "x")] and os.listdir(f"{scratch}/t/versoes")
