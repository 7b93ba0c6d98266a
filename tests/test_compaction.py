"""Tests for batch compaction and recovery from interrupted compactions."""

import pytest

from seisframe.session import create_local_df
from seisframe.storage import compaction
from seisframe.storage.batches import KeyedTable
from seisframe.storage.compaction import CompactedTable, BatchRange
from seisframe.storage.tables import TableFolder
from tests.helpers import collect_sorted

SCHEMA = "key int, value int"


def list_batch_folders(table_dir) -> list[str]:
    return sorted(folder.name for folder in table_dir.glob("[0-9]*"))


@pytest.mark.parametrize("key", [[], ["key"]])
def test_compaction_and_batch_replay_preserve_rows_and_limit_folder_count(
    spark, tmp_path, key
):
    table = CompactedTable(spark, str(tmp_path), SCHEMA, key, max_pieces=3)
    written_rows = []
    for batch_id in range(9):
        written_rows += (rows := [(batch_id % 4, batch_id), (10 + batch_id, None)])
        for _ in range(1 + (batch_id == 5)):
            table.write(create_local_df(spark, rows, SCHEMA), batch_id)
        assert collect_sorted(table.read()) == sorted(
            dict(written_rows).items() if key else written_rows
        )
        assert len(list_batch_folders(tmp_path)) <= 3
    assert len(list((tmp_path / "_replaced").iterdir())) == 1


@pytest.mark.parametrize(
    "finished", [False, True], ids=["while writing", "before clearing up"]
)
def test_interrupted_compaction_preserves_rows_and_next_run_cleans_up(
    spark, tmp_path, monkeypatch, finished
):
    def failing_retire(*_):
        raise OSError("stopped on purpose")

    table = CompactedTable(spark, str(tmp_path), SCHEMA, max_pieces=3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(TableFolder, "retire", failing_retire)
        for batch_id in range(4):
            table.write(create_local_df(spark, [(1, batch_id)], SCHEMA), batch_id)
    if not finished:
        (tmp_path / BatchRange(0, 2).folder / "_SUCCESS").unlink()

    resumed_table = CompactedTable(spark, str(tmp_path), SCHEMA, max_pieces=3)
    assert len(list_batch_folders(tmp_path)) == 5 and collect_sorted(
        resumed_table.read()
    ) == [(1, batch_id) for batch_id in range(4)]
    folders_before = set(list_batch_folders(tmp_path))
    resumed_table.write(create_local_df(spark, [(1, 4)], SCHEMA), 4)
    assert len(list_batch_folders(tmp_path)) <= 3 and collect_sorted(
        resumed_table.read()
    ) == [(1, batch_id) for batch_id in range(5)]
    assert len(list_batch_folders(tmp_path / "_replaced")) == len(
        folders_before - set(list_batch_folders(tmp_path))
    )


def test_upsert_removes_batches_older_than_committed_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_batches=2)
    for batch_id in range(6):
        table.upsert(
            create_local_df(spark, [(batch_id % 4, batch_id)], SCHEMA), batch_id
        )
    assert list_batch_folders(tmp_path) == [
        "000000000004-snapshot",
        "000000000005-changes",
    ]
    assert collect_sorted(table.read()) == [(0, 4), (1, 5), (2, 2), (3, 3)]


def test_write_amplification_is_logarithmic():
    batch_ranges, n_rewritten = [], 0
    for batch_id in range(20_000):
        if len(batch_ranges) == 16:
            to_compact = compaction._select_ranges_to_compact(batch_ranges, 15)
            batch_ranges[-len(to_compact) :] = [
                BatchRange(to_compact[0].first, to_compact[-1].last)
            ]
            n_rewritten += to_compact[-1].last - to_compact[0].first + 1
        batch_ranges.append(BatchRange(batch_id, batch_id))
    assert len(batch_ranges) <= 16 and n_rewritten / 20_000 < (20_000).bit_length()
