"""Test catalog tables, append and upsert tables, and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from callsift.operators.joins import prune_by_key_range
from callsift.plans.loading import seed_taxonomy
from callsift.schemas import INPUT_TABLES
from callsift.session import unless_set
from callsift.sources import dataset, scratch
from callsift.sources.catalog import Database
from callsift.sources.dataset import Dataset, rebalance_scan
from callsift.streaming import tables
from callsift.streaming.tables import AppendTable, KeyedTable
from tests.samples import make_call
from tests.support import bag, collect_by_key, get_physical_plan, write_dataset


def reopen_database(database):
    """Open the same directory under a new name to simulate a new process without a metastore."""
    return Database(database.spark, f"{database.name}_again", database.folder.path)


def test_typed_tables_enforce_lengths_and_fill_defaults(frame, database):
    database.create(
        "notes", "code VARCHAR(2), seen TIMESTAMP DEFAULT current_timestamp()"
    )
    database.insert("notes", frame("code STRING", [("éé",)]))
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        database.insert("notes", frame("code STRING", [("abc",)]))
    assert bag(database.read("NOTES"), "code", F.col("seen").isNotNull()) == {
        ("éé", True): 1
    }
    database.create("notes", "code STRING")
    assert database.read("notes").isEmpty()


def test_seed_taxonomy_drops_only_rows_over_length_limit(frame, database):
    pairs = [
        ("Fees", "Won't pay, é"),
        ("Fees", "Won't pay, é"),
        (None, None),
        ("é" * 255, " "),
    ]
    taxonomy_df = seed_taxonomy(
        frame("topic STRING, subtopic STRING", [*pairs, ("a", "b" * 256)]), database
    )
    assert bag(taxonomy_df) == {pairs[0]: 2, pairs[2]: 1, pairs[3]: 1}


def test_failed_replace_leaves_table_readable(spark, database):
    database.replace("numbers", spark.range(3))
    database.replace(
        "numbers", database.read("numbers").select((F.col("id") + 1).alias("id"))
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        database.replace("numbers", spark.range(3).selectExpr("6 div id AS id"))
    for db in (database, reopen_database(database)):
        assert set(bag(db.read("numbers"))) == {(1,), (2,), (3,)}
    assert len(database.versions("numbers")) == 2


def test_attached_files_are_queryable_by_table_name(spark, word_lists, database):
    for _ in range(2):
        database.attach(
            "glossary", INPUT_TABLES["glossary"], word_lists.path("glossary")
        )
    result_df = spark.sql(f"SELECT * FROM {database.name.upper()}.Glossary")
    assert bag(result_df) == bag(word_lists.table("glossary"))


def test_replace_rejects_managed_table(spark, database):
    spark.range(1).write.saveAsTable(database.qualify("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        database.replace("theirs", spark.range(5))
    assert database.read("theirs").count() == 1


def test_rejects_path_traversal_in_table_name(spark, database):
    with pytest.raises(ValueError, match="only letters"):
        database.replace("../elsewhere", spark.range(1))


def test_append_is_idempotent_per_batch_id(spark, database):
    table = AppendTable(database, "log", "id BIGINT")
    table.append(spark.range(2), 0)
    table.append(spark.range(50), 0)
    table.append(spark.range(0), 1)
    reopened_table = AppendTable(reopen_database(database), "log", "id BIGINT")
    assert set(bag(reopened_table.read())) == {(0, 0), (1, 0)}
    assert reopened_table.batch_ids() == [0, 1]


def test_new_process_reads_append_table_without_its_writer_job(spark, database):
    table = AppendTable(database, "log", "id BIGINT")
    table.checkpoint().mark("metadata")
    table.append(spark.range(2), 0)
    assert bag(reopen_database(database).read("log")) == bag(table.read())
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        database.read("absent")


def test_rejects_mixing_manual_and_streaming_batch_ids(spark, database):
    manual_table = AppendTable(database, "by_hand", "id BIGINT")
    manual_table.append(spark.range(1), manual_table.next_batch_id())
    with pytest.raises(ValueError, match="new stream"):
        manual_table.checkpoint()
    streaming_table = AppendTable(database, "streamed", "id BIGINT")
    streaming_table.checkpoint().create()
    with pytest.raises(ValueError, match="fed by a stream"):
        streaming_table.next_batch_id()


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    frame, database, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 3)
    batches = {
        0: {"a": 1, None: 2},
        1: {"b": 3, None: 4},
        3: {"a": None},
        4: {"b": 5},
        8: {"a": 6, None: None},
    }
    table = KeyedTable(database, "state", "key STRING, n INT", ["key"])
    expected = {}
    for batch_id, changes in batches.items():
        rows = [(key, n, n is None) for key, n in changes.items()]
        table.upsert(frame("key STRING, n INT, is_removed BOOLEAN", rows), batch_id)
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
        assert collect_by_key(table.read(), "key", "n") == expected
    assert (
        collect_by_key(reopen_database(database).read("state"), "key", "n") == expected
    )
    reopened_table = KeyedTable(
        reopen_database(database), "state", "key STRING, n INT", ["key"]
    )
    assert collect_by_key(reopened_table.read_with_removed(), "key", "n") == {
        "a": 6,
        "b": 5,
        None: None,
    }
    assert [folder.path[-1] for folder in reopened_table.superseded()] == [
        "0",
        "1",
        "3",
        "4",
    ]


def test_key_ranges_contain_their_keys_and_widen_with_magnitude(frame):
    range_start_by_key = {
        None: 0,
        2**20 - 1: 0,
        2**20: 2**20,
        -1: -(2**20),
        2**40 + 2**31 - 1: 2**40,
        2**40 + 2**31: 2**40 + 2**31,
        2**63 - 1: 2**63 - 2**53,
        -(2**63): -(2**63),
    }
    keys_df = frame("id BIGINT", [(key,) for key in range_start_by_key])
    assert collect_by_key(keys_df, "id", tables.key_range("id")) == range_start_by_key


def test_keyed_table_snapshots_each_key_range_independently(
    frame, database, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_SNAPSHOT", 3)
    low_key, high_key = -(2**63), 2**40
    batches = {
        -1: {},
        0: {low_key: 1, high_key: 2, high_key + 1: 3, None: 4},
        1: {low_key: 5, 7: 6},
        3: {high_key: None},
        4: {7: 7, high_key + 2: 8},
        5: {},
        8: {None: None},
    }
    table = KeyedTable(database, "state", "key BIGINT, n INT", ["key"], ranged=True)
    expected = {}
    for batch_id, changes in batches.items():
        rows = [(key, n, n is None) for key, n in changes.items()]
        table.upsert(frame("key BIGINT, n INT, is_removed BOOLEAN", rows), batch_id)
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
        assert collect_by_key(table.read(), "key", "n") == expected
    assert bag(reopen_database(database).read("state")) == bag(table.read())
    reopened_table = KeyedTable(
        reopen_database(database), "state", "key BIGINT, n INT", ["key"], ranged=True
    )
    assert collect_by_key(reopened_table.read(), "key", "n") == expected
    assert [
        folder.path.split("batch_id=")[1] for folder in reopened_table.superseded()
    ] == [
        "-1/key_range=-1",
        "0/key_range=0",
        f"0/key_range={high_key}",
        "1/key_range=0",
        "4/key_range=0",
    ]
    with pytest.raises(ValueError, match="other partitions"):
        KeyedTable(database, "state", "key BIGINT, n INT", ["key"])


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    unscoped_df = scratch.materialize(spark.range(3), "kept")
    with scratch.scratch_scope(spark):
        scratch.materialize(spark.range(3), "fleeting")
        assert len(list(checkpoint_dir.glob("*/*/fleeting-*"))) == 1
    assert not list(checkpoint_dir.glob("*/*/fleeting-*"))
    assert unscoped_df.count() == 3


def test_scratch_steps_retain_only_latest_outputs_and_survive_failed_step(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    steps = scratch.ScratchSteps(spark, keep=2)
    current_df = spark.range(1)
    for _ in range(4):
        with steps.step():
            previous_df, current_df = current_df, scratch.materialize(
                current_df.selectExpr("id + 1 AS id"), "link"
            )
    with pytest.raises(RuntimeError, match="stopped"), steps.step():
        scratch.materialize(current_df, "link")
        raise RuntimeError("stopped")
    assert len(list(checkpoint_dir.glob("*/*/link-*"))) == 2
    assert (previous_df.first().id, current_df.first().id) == (3, 4)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_cluster_rejects_default_warehouse_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.sql.warehouse.dir": "file:/home/job/spark-warehouse"},
        catalog=SimpleNamespace(databaseExists=lambda name: False),
    )
    with pytest.raises(ValueError, match="all executors"):
        Database(cluster_session, "support")


def test_key_range_pruning_skips_rows_between_late_and_recent_keys(spark, frame):
    changed_keys_df = frame("id BIGINT", [(7,), (99_998,), (99_999,), (None,)])
    assert bag(prune_by_key_range(spark.range(100_000), changed_keys_df, "id")) == bag(
        changed_keys_df.dropna()
    )


def test_rebalance_scan_shuffles_only_when_partitions_are_too_few(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert rebalance_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == num_cores
    assert "Exchange" not in get_physical_plan(
        rebalance_scan(spark.range(0, 100, 1, num_cores))
    )


def test_single_row_group_file_is_repartitioned_evenly_across_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    data_dir = write_dataset(
        tmp_path, {"call_transcripts": [make_call(n, str(n)) for n in range(5000)]}
    )
    data = Dataset(spark, data_dir)
    file_size = Path(data.path("call_transcripts")).stat().st_size
    with unless_set(
        spark, "spark.sql.files.maxPartitionBytes", str(file_size // num_cores)
    ):
        assert data.table("call_transcripts").rdd.getNumPartitions() >= num_cores
        rows_per_partition = bag(data.calls(), F.spark_partition_id())
    assert len(rows_per_partition) == num_cores
    assert max(rows_per_partition.values()) - min(rows_per_partition.values()) <= 1


def test_only_small_word_lists_are_coalesced_to_one_partition(word_lists, monkeypatch):
    def get_distinct_plan(table_name):
        return get_physical_plan(word_lists.table(table_name).distinct())

    assert "Exchange" not in get_distinct_plan("glossary")
    assert "Coalesce" not in get_distinct_plan("call_transcripts")
    monkeypatch.setattr(dataset, "SMALL_WORD_LIST_BYTES", 1)
    assert "Coalesce" not in get_distinct_plan("glossary")
