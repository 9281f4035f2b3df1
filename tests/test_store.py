"""Test that releases are atomic and upserts match a dictionary reference model."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from orderloom.schemas import Partitioning, Table
from orderloom.sources import store as store_module
from orderloom.sources.store import TableStore
from tests.samples import make_df

LEFT = Table("left_side", {"id": "bigint", "value": "string"}, ("id",))
RIGHT = Table("right_side", LEFT.types, LEFT.key)


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace_all(
        {table: make_df(spark, table, [(1, "old")]) for table in (LEFT, RIGHT)}
    )
    return store


def test_failed_or_abandoned_release_is_rolled_back(spark, store, tmp_path):
    with pytest.raises(ZeroDivisionError), store.release() as release:
        release.replace(LEFT, make_df(spark, LEFT, [(1, "new")]))
        assert release.read(LEFT).collect() == [(1, "new")]
        raise ZeroDivisionError
    with store.release() as release:
        release.create(RIGHT)
        release.abandon()
    assert store.read(LEFT).collect() == store.read(RIGHT).collect() == [(1, "old")]
    assert len(list(tmp_path.glob("release=*"))) == 1


def test_snapshot_is_isolated_from_later_writes(spark, store):
    snapshot = store.snapshot()
    store.replace_all({LEFT: make_df(spark, LEFT, [])})
    assert snapshot.read(LEFT).collect() == [(1, "old")]
    assert store.read(LEFT).collect() == []


def test_application_deletes_own_expired_releases_and_lists_others_as_unused(
    spark, store, tmp_path, monkeypatch
):
    def parse_release_numbers(paths):
        return sorted(
            int(str(path).split("release=")[1].split("-")[0]) for path in paths
        )

    store.replace_all({LEFT: make_df(spark, LEFT, [])})
    monkeypatch.setattr(store_module, "_own_releases", defaultdict(list))
    for _ in range(5):
        store.replace_all({LEFT: make_df(spark, LEFT, [(2, "new")])})
    assert parse_release_numbers(tmp_path.glob("release=*")) == [
        1,
        2,
        5,
        6,
        7,
    ] and parse_release_numbers(store.unused_folders()) == [2]
    assert store.read(RIGHT).collect() == [(1, "old")]


def test_concurrent_writer_that_commits_second_fails(store):
    with pytest.raises(FileExistsError), store.release() as slow_release:
        slow_release.create(LEFT)
        with store.release() as fast_release:
            fast_release.create(RIGHT)
    assert (store.read(LEFT).count(), store.read(RIGHT).count()) == (1, 0)


def test_reading_unknown_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


@pytest.mark.parametrize("source", [None, "id", "value"])
def test_upserts_match_reference_dict_for_any_partitioning(spark, store, source):
    table = replace(
        LEFT,
        partitioning=source
        and Partitioning("part", source, f"ascii(right({source}, 1)) % 3"),
    )
    store.replace_all({table: store.read(LEFT)})
    rng, expected = random.Random(3), {1: "old"}
    for step in range(6):
        changes = {
            key: rng.choice([f"v{step}", None, "gone"])
            for key in rng.sample([None, *range(5)], 3)
        }
        with store.release() as release:
            release.upsert(
                table,
                make_df(spark, LEFT, list(changes.items())),
                delete_when="value = 'gone'",
            )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert sorted(
            store.read(LEFT).collect(), key=lambda row: str(row[0])
        ) == sorted(expected.items(), key=str)


def test_appends_add_files_until_compaction_threshold(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "UNMERGED_WRITES", 3)
    table = replace(LEFT, partitioning=Partitioning("part", "value", "length(value)"))
    store.replace_all({table: make_df(spark, LEFT, [(0, "apart"), (1, "old")])})
    file_counts = []
    for rows in ([(2, "new")], [(3, "new")], [(4, "new")], [], [(5, None)]):
        with store.release() as release:
            release.append(table, make_df(spark, LEFT, rows))
        file_counts.append(len(store.read(table).inputFiles()))
    assert file_counts == [3, 4, 2, 2, 3]
    assert sorted(store.read(table).collect()) == list(
        enumerate(["apart", "old", "new", "new", "new", None])
    )
