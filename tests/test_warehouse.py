import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staylens.sources import scratch
from staylens.sources import warehouse as warehouse_module
from staylens.sources.blobs import resolve_path
from tests.compare import assert_same_rows
from tests.samples import make_dataframe

SCHEMA = "key int, value string"


def test_draft_is_not_visible_until_published(spark, warehouse):
    table_names = [
        "fact_listing",
        "price_grid",
        "heatmap_tile",
        "avg_price",
        "unrelated",
    ]
    first_release = warehouse.publish_tables(dict.fromkeys(table_names, spark.range(1)))
    draft = warehouse.amend()
    draft.write_all(dict.fromkeys(["fact_listing", "avg_price"], spark.range(5)))
    assert warehouse.read("fact_listing").count() == 1
    assert set(draft.publish().tables) == {"fact_listing", "avg_price", "unrelated"}
    assert warehouse.read("fact_listing").count() == 5
    assert first_release.read("fact_listing").count() == 1
    with pytest.raises(KeyError):
        warehouse.read("price_grid")


def test_superseded_and_abandoned_folders_are_listed_but_not_deleted(spark, warehouse):
    old = warehouse.publish_tables({"changed": spark.range(1), "kept": spark.range(1)})
    abandoned = warehouse.amend()
    abandoned.write("changed", spark.range(2))
    warehouse.publish_table("changed", spark.range(3))
    warehouse.amend().write("under_way", spark.range(4))
    expected = {
        f"{warehouse.path}/{x.tables['changed'].folder}" for x in (old, abandoned)
    }
    assert set(warehouse.unused_folders()) == expected
    assert old.read("changed").count() == 1


def test_publishing_second_concurrent_draft_fails(spark, warehouse):
    first_draft = warehouse.amend()
    second_draft = warehouse.amend()
    first_draft.write("table", spark.range(1))
    second_draft.write("table", spark.range(2))
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert warehouse.read("table").count() == 1


@pytest.mark.parametrize("size", [3, 3000], ids=["table rewritten", "changes combined"])
def test_upserts_and_deletes_are_preserved_across_compactions(
    spark, warehouse, monkeypatch, size
):
    monkeypatch.setattr(warehouse_module, "MOST_CHANGE_FOLDERS", 2)
    rng = random.Random(size)
    expected = {key: f"first {key}" for key in range(size)}
    warehouse.publish_table(
        "table", make_dataframe(spark, expected.items(), SCHEMA).coalesce(1)
    )
    initial_folder = warehouse.current().tables["table"].folder
    for step in range(5):
        changes = {
            key: rng.choice([None, f"step {step}"]) for key in rng.sample(range(8), 4)
        }
        draft = warehouse.amend()
        changes_df = make_dataframe(spark, changes.items(), SCHEMA).coalesce(1)
        draft.upsert("table", changes_df, ["key"], delete=F.isnull("value"))
        release = draft.publish()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(release.read("table"), expected.items())
        assert len(release.tables["table"].change_folders) <= 2
    keys_df = make_dataframe(spark, zip(range(10)), "key int")
    expected_subset = [item for item in expected.items() if item[0] < 10]
    assert_same_rows(release.read_keys("table", keys_df, ["key"]), expected_subset)
    assert (release.tables["table"].folder == initial_folder) == (size == 3000)


@pytest.mark.parametrize("size", [3, 3000], ids=["table rewritten", "changes combined"])
def test_out_of_order_upserts_keep_highest_version(spark, warehouse, monkeypatch, size):
    monkeypatch.setattr(warehouse_module, "MOST_CHANGE_FOLDERS", 2)
    rng = random.Random(size)
    schema = "key int, version int"
    expected = dict.fromkeys(range(size), 50)
    warehouse.publish_table(
        "table", make_dataframe(spark, expected.items(), schema).coalesce(1)
    )
    for _ in range(4):
        rows = [(rng.randrange(6), rng.randrange(100)) for _ in range(6)]
        draft = warehouse.amend()
        draft.upsert_if_newer(
            "table", make_dataframe(spark, rows, schema), ["key"], ["version"]
        )
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
        assert_same_rows(draft.publish().read("table"), expected.items())


def test_compacts_small_change_folders_without_rewriting_large_one(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MOST_CHANGE_FOLDERS", 2)
    draft = warehouse.amend()
    draft.append("table", spark.range(10_000).coalesce(1))
    [large_folder] = draft.tables["table"].change_folders
    for _ in range(3):
        draft.append("table", spark.range(1).coalesce(1))
    assert draft.tables["table"].change_folders[:-1] == [large_folder]
    assert draft.read("table").count() == 10_003


def test_latest_upsert_in_draft_takes_precedence(spark, warehouse):
    draft = warehouse.amend()
    for value in ("b", "c", "a"):
        draft.upsert("table", make_dataframe(spark, [(1, value)], SCHEMA), ["key"])
        assert_same_rows(draft.read("table"), [(1, value)])


def test_sql_resolves_table_names_and_binds_parameters(spark, warehouse):
    release = warehouse.publish_tables(
        {"notes": make_dataframe(spark, [(1, "it's"), (2, "b")], SCHEMA)}
    )
    assert_same_rows(
        release.sql("SELECT key FROM {notes} WHERE value = :text", text="it's"), [(1,)]
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = scratch.materialise(spark.range(3))
    with scratch.scratch_scope():
        _, scoped_path = resolve_path(scratch.create_scratch_folder(spark).path)
        assert Path(scoped_path).is_dir()
    assert not Path(scoped_path).exists()
    assert unscoped_df.count() == 3
