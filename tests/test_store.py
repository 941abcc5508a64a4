from datetime import date

import pytest

from lexwake.scaling import joins
from lexwake.sources import store as store_module
from lexwake.sources.store import Table, TableStore
from tests.compare import assert_rows
from tests.samples import create_df

COUNTS_TABLE = Table("counts", "key string, day date, n long", "day")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [("a", MONDAY, 1), ("b", TUESDAY, 2), (None, None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, COUNTS_TABLE.schema)


@pytest.fixture
def store(spark, tmp_path, rows):
    table_store = TableStore(spark, str(tmp_path))
    assert table_store.is_new
    with table_store.transaction():
        table_store.append(COUNTS_TABLE, rows(*INITIAL_ROWS))
    return table_store


def reopen_store(store):
    return TableStore(store.spark, store.root)


def test_failed_transaction_rolls_back(store, rows):
    with pytest.raises(KeyboardInterrupt), store.transaction(batch_id=0):
        store.replace(COUNTS_TABLE, rows(("z", MONDAY, 9)))
        assert_rows(reopen_store(store).read(COUNTS_TABLE), INITIAL_ROWS)
        raise KeyboardInterrupt
    assert not store.has_batch(0)
    assert_rows(store.read(COUNTS_TABLE), INITIAL_ROWS)


def test_upsert_matches_null_keys_and_preserves_other_partitions(store, rows):
    original_files = store.read(COUNTS_TABLE, [str(TUESDAY)]).inputFiles()
    with store.transaction():
        store.upsert(
            COUNTS_TABLE, rows((None, None, 4), ("c", MONDAY, 5)), ["key", "day"]
        )
    assert_rows(
        reopen_store(store).read(COUNTS_TABLE),
        [*INITIAL_ROWS[:2], (None, None, 4), ("c", MONDAY, 5)],
    )
    assert store.read(COUNTS_TABLE, [str(TUESDAY)]).inputFiles() == original_files


def test_replaced_folders_are_listed_as_unused(store, rows):
    snapshot_df = store.read(COUNTS_TABLE)
    with store.transaction():
        store.replace(COUNTS_TABLE, rows(), [str(MONDAY)])
    (unused_folder,) = store.unused_folders(COUNTS_TABLE)
    assert unused_folder.endswith(str(MONDAY))
    assert_rows(snapshot_df, INITIAL_ROWS)


def test_add_counts_applies_deltas_and_drops_zero_counts(store, rows):
    with store.transaction():
        store.add_counts(
            COUNTS_TABLE, rows(("a", MONDAY, -1), (None, None, 1)), ["key", "day"]
        )
    assert_rows(store.read(COUNTS_TABLE), [("b", TUESDAY, 2), (None, None, 4)])


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_anti_join_stored_returns_only_new_rows(
    store, rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    new_row = ("a", MONDAY, 2)
    incoming_df = rows(*INITIAL_ROWS, new_row)
    assert_rows(
        joins.anti_join_stored(
            incoming_df, 4, store.read(COUNTS_TABLE), incoming_df.columns
        ),
        [new_row],
    )


def test_fragmented_partition_is_compacted(store, rows, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_PARTITION", 2)
    new_rows = [("a", MONDAY, n) for n in (5, 6)]
    with store.transaction():
        for row in new_rows:
            store.append(COUNTS_TABLE, rows(row))
    assert len(store.read(COUNTS_TABLE, [str(MONDAY)]).inputFiles()) == 2
    assert_rows(store.read(COUNTS_TABLE), INITIAL_ROWS + new_rows)


def test_concurrent_writer_is_rejected(store):
    stale_store = reopen_store(store)
    with store.transaction():
        pass
    with pytest.raises(FileExistsError), stale_store.transaction():
        pass
