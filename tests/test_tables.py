"""Published tables expose only current rows to any reader and recover from a failure at any point in a write."""

from __future__ import annotations

from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from rxledger.functions.frames import get_latest_records
from rxledger.functions.scratch import materialise, new_scratch_path
from rxledger.sources.files import Location
from rxledger.sources.schemas import SchemaError
from rxledger.sources.upserts import upsert
from tests.comparing import collect_by_key
from tests.samples import month
from tests.stopping import Stop


@pytest.fixture
def table(warehouse):
    return warehouse.table("facts", "numbers")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_unpublished_table_cannot_be_read(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_direct_parquet_readers_see_only_current_rows(spark, table):
    table.replace(spark.range(2), load=1)
    table.append(spark.range(5, 6), source="late")
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0, 1, 5]
    assert table.state().notes == {"load": 1, "source": "late"}
    assert (
        ids(table.replace(table.read().filter("id > 0")))
        == ids(spark.read.parquet(table.path))
        == [1, 5]
    )
    assert sorted(pq.read_table(table.path)["id"].to_pylist()) == [1, 5]


@pytest.mark.parametrize("whole", [True, False], ids=["whole table", "two months"])
def test_replace_is_atomic_when_any_rename_fails(spark, warehouse, whole):
    old_df, new_df = (
        spark.range(start, start + 2).selectExpr(
            "id", "make_date(2024, id % 2 + 1, 1) AS m"
        )
        for start in (0, 2)
    )
    original_move_to = Location.move_to
    for max_moves in count():
        table, move_counter = (
            warehouse.table("facts", f"stopped_after_{max_moves}"),
            count(),
        )
        table.replace(old_df, "m", load="old")

        def move_or_fail(source, target):
            if next(move_counter) >= max_moves:
                raise Stop
            original_move_to(source, target)

        try:
            with patch.object(Location, "move_to", move_or_fail):
                if whole:
                    table.replace(new_df, "m", load="new")
                else:
                    table.replace_months(new_df, [month(1), month(2)], load="new")
            break
        except Stop:
            assert (table.state().notes["load"], ids(table.read())) in [
                ("old", [0, 1]),
                ("new", [2, 3]),
            ]
    assert max_moves > 3


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(0, 8, 1, 8).selectExpr(
                "IF(id < 7, id, raise_error('disk full')) AS id"
            )
        )
    assert ids(table.read()) == [0, 1, 2]


def test_concurrent_write_conflict_preserves_first_commit(
    spark, warehouse, table, monkeypatch
):
    def simulate_concurrent_write(df, folder, month_column):
        warehouse.table("facts", "numbers").replace(spark.range(1))

    monkeypatch.setattr(table, "_write", simulate_concurrent_write)
    with pytest.raises(FileExistsError):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0]


def test_replace_months_overwrites_or_clears_only_listed_partitions(spark, table):
    def make_monthly_df(*rows):
        return spark.createDataFrame(
            [(number and month(number), label) for number, label in rows],
            "m date, id string",
        )

    table.replace(make_monthly_df((1, "a"), (2, "b"), (3, "c"), (None, "d")), "m")
    assert ids(
        table.replace_months(
            make_monthly_df((1, "unlisted"), (2, "B")), [month(2), month(3)]
        )
    ) == ["B", "a", "d"]
    assert ids(table.replace_months(make_monthly_df((None, "D")), [None])) == [
        "B",
        "D",
        "a",
    ]
    assert ids(table.replace_months(make_monthly_df((1, "unlisted")), [])) == [
        "B",
        "D",
        "a",
    ]


def test_replace_months_rejects_unpartitioned_table(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="partitioned by month"):
        table.replace_months(spark.range(1), [month(1)])


def test_schema_evolution_allows_new_columns_but_not_drops_or_type_changes(
    spark, table
):
    table.replace(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'new' AS label", "id"))
    evolved_df = table.read()
    assert evolved_df.columns == ["id", "label"]
    assert collect_by_key(evolved_df, "id", "label") == {0: None, 1: "new"}
    for incompatible_df in (
        evolved_df.drop("label"),
        evolved_df.selectExpr("string(id) AS id", "label"),
    ):
        with pytest.raises(SchemaError):
            table.replace(incompatible_df)


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    def upsert_rows(*rows):
        upsert(
            table,
            spark.createDataFrame(rows, "id long, load int"),
            ["id"],
            lambda df: get_latest_records(df, ["id"], "load"),
        )

    table.replace(spark.range(0, 8, 1, 4).selectExpr("id", "1 AS load"))
    original_files = set(Path(table.path).glob("*.parquet"))
    upsert_rows((0, 2), (1, 0), (8, 2), (None, 2))
    upsert_rows((None, 3))
    assert collect_by_key(
        spark.read.parquet(table.path), "id", "load"
    ) == dict.fromkeys(range(8), 1) | {0: 2, 8: 2, None: 3}
    assert sum(file.exists() for file in original_files) == 3


def test_upsert_swaps_affected_partitions_as_whole_directories(spark, table):
    month_expr = "IF(id % 3 = 0, NULL, make_date(2024, id % 3, 1)) AS m"
    for start in (0, 3):
        table.append(
            spark.range(start, start + 3).selectExpr("id", "1 AS load", month_expr), "m"
        )
    unaffected_files = set(Path(table.path).glob("m=2024-02-01/*.parquet"))
    updates_df = (
        spark.range(6)
        .filter("id IN (0, 1, 4)")
        .selectExpr("id", "2 AS load", month_expr)
    )
    with patch.object(
        Location, "move_to", autospec=True, side_effect=Location.move_to
    ) as mock_move_to:
        upsert(
            table, updates_df, ["id"], lambda df: get_latest_records(df, ["id"], "load")
        )
    assert collect_by_key(table.read(), "id", "load") == {
        0: 2,
        1: 2,
        2: 1,
        3: 1,
        4: 2,
        5: 1,
    }
    assert ids(table.read()) == list(range(6))
    assert not any(
        str(call.args[0]).endswith(".parquet") for call in mock_move_to.call_args_list
    )
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialise(spark.range(3)).inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "step")


def test_column_names_that_need_quoting(spark, warehouse):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` long, `two words` long, `null` long")
    stored_df = warehouse.table("facts", "oddly_named").replace(df)
    assert (stored_df.columns, stored_df.collect()) == (
        ["a.b", "two words", "null"],
        [(1, 2, 3)],
    )
