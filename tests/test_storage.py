"""Tests that table writes are atomic and scratch data stays in the shared folder."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from starsmith.operators.staging import materialize, materialize_result
from starsmith.schemas import LOCATIONS
from starsmith.session import run_in_parallel, settings
from starsmith.storage.scratch import ScratchFolder, new_shared_location, scratch_scope
from starsmith.storage.warehouse import Warehouse
from tests.support import make_df, rows_of


@pytest.fixture
def shared_folder(spark, tmp_path):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf):
        yield tmp_path


def test_failed_write_leaves_table_and_catalog_entry_unchanged(spark, warehouse):
    warehouse.store("trial", "numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        warehouse.store("trial", "numbers", failing_df)
    assert warehouse.table("trial", "numbers").read().count() == 3
    assert spark.table("trial.numbers").count() == 3


def test_reader_keeps_snapshot_after_overwrite(spark, warehouse):
    snapshot_df = warehouse.store("trial", "numbers", spark.range(3))
    warehouse.store(
        "trial", "numbers", snapshot_df.select((col("id") + 10).alias("later"))
    )
    assert rows_of(snapshot_df) == [(0,), (1,), (2,)]
    assert rows_of(spark.table("trial.numbers").select("later")) == [
        (10,),
        (11,),
        (12,),
    ]
    assert len(warehouse.table("trial", "numbers").unused_folders()) == 1


def test_table_can_be_republished_after_its_files_are_deleted(spark, warehouse):
    with scratch_scope():
        temp_warehouse = Warehouse(spark, ScratchFolder(spark, "warehouse").path)
        temp_warehouse.store("trial", "numbers", spark.range(3))
    warehouse.store("trial", "numbers", spark.range(5))
    assert spark.table("trial.numbers").count() == 5


def test_declared_schema_resolves_columns_by_name_and_rejects_type_mismatch(
    spark, warehouse
):
    table = warehouse.table("bronze", LOCATIONS)
    table.replace(make_df(spark, "cntry string, cid string", [("DE", "K1")]))
    with pytest.raises(TypeError):
        table.append(make_df(spark, "cid int, cntry string", [(2, "US")]))
    assert rows_of(table.read()) == [("K1", "DE")]


def test_missing_table_raises_and_new_table_is_empty(spark, warehouse):
    table = warehouse.table("trial", "nothing")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create("id bigint")
    warehouse.publish_all()
    assert table.read().isEmpty() and spark.table("trial.nothing").dtypes == [
        ("id", "bigint")
    ]


def test_partition_exchange_preserves_files_of_other_partitions(spark, warehouse):
    table = warehouse.partitioned_table("trial", "parts")
    table.load(make_df(spark, "id int", zip([None, 1, 2, 11, 21])), "id div 10")
    unchanged_files = table.read_parts({"none", "2"}).inputFiles()
    table.exchange({"0"}, make_df(spark, "id int", zip([12, 31])), checked=True)
    warehouse.publish("trial", "parts")
    assert rows_of(spark.table("trial.parts")) == list(zip([None, 11, 12, 21, 31]))
    assert set(unchanged_files) < set(table.read().inputFiles())
    assert table.parts_changed_since(1) == {"0", "1", "3"}
    assert table.note("checked")


@pytest.mark.parametrize("open_table", [Warehouse.table, Warehouse.partitioned_table])
def test_compaction_preserves_appended_rows_and_metadata(spark, warehouse, open_table):
    table = open_table(warehouse, "trial", "appended")
    table.create("id bigint", part_expression="'all'")
    for batch_id in range(8):
        table.append(spark.range(batch_id, batch_id + 1), last_batch=batch_id)
        assert table.version().number == batch_id + 2
    table.compact()
    assert rows_of(table.read()) == list(zip(range(8)))
    assert (len(table.version().folders), table.note("last_batch")) == (1, 7)


def test_upsert_replaces_matching_keys_without_rewriting_other_rows(spark, warehouse):
    def make_batch(*rows):
        return make_df(spark, "name string, size int", rows)

    table = warehouse.keyed_table("trial", "keyed")
    table.load(
        make_batch(("a", 1), (" a", 2), ("b", 3), (None, 4), ("c", 5)), ["trim(name)"]
    )
    initial_files = set(table.read().inputFiles())
    table.upsert(
        make_df(spark, "key string", zip(["a", None])), make_batch(("a ", 6), ("d", 7))
    )
    table.upsert(make_df(spark, "key string", zip("db")), make_batch(("d", 8)))
    expected = [("a ", 6), ("c", 5), ("d", 8)]
    warehouse.publish("trial", "keyed")
    assert rows_of(table.read()) == rows_of(spark.table("trial.keyed")) == expected
    assert initial_files < set(table.read().inputFiles()) and not table.unused_folders()
    assert list(map(rows_of, table.changes_since(2))) == [
        [("b", 3), ("d", 7)],
        [("d", 8)],
    ]

    table.compact()
    assert rows_of(table.read()) == expected
    assert (len(table.version().folders), table.version().replaced) == (1, [])
    table.upsert(make_df(spark, "key string", zip("c")), make_batch())
    assert rows_of(table.read()) == [("a ", 6), ("d", 8)]


def test_materialize_result_cleans_up_intermediate_data(spark, shared_folder):
    result_df = materialize_result(
        spark, lambda: materialize(materialize(spark.range(2)))
    )
    assert len(list(shared_folder.iterdir())) == 1
    assert result_df.count() == 2


def test_scratch_scope_removes_only_folders_created_inside_it(spark, shared_folder):
    existing_df = materialize(spark.range(2))
    with scratch_scope():
        run_in_parallel(spark, [lambda: materialize(spark.range(2))] * 2)
        assert len(list(shared_folder.iterdir())) == 3
    assert len(list(shared_folder.iterdir())) == 1
    assert existing_df.count() == 2


def test_shared_location_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_location(spark, "stage")


def test_parallel_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
