"""Tests for keyed tables, versioned outputs, scratch directories and JDBC storage."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from courtline.schemas import LOG_COLUMNS, QUOTE, QUOTE_COLUMNS
from courtline.storage import database as jdbc
from courtline.storage.scratch import scratch_folder, shared_folder
from tests.support import rows as make
from tests.support.compare import assert_rows_equal, collect_sorted_values


def inject_task_failure(logs_df):
    margin = F.when(F.col("team") == "BAY", F.raise_error("made-up failure")).otherwise(
        F.col("home_margin")
    )
    return logs_df.repartition(4).withColumn("home_margin", margin)


def test_insert_if_absent_never_updates_rows_or_duplicates_keys(spark, warehouse):
    table = warehouse.game_logs
    assert table.read().count() == 0 and not table.exists()
    assert (
        table.insert_if_absent(make.logs(spark, make.game(0, ortg=None)[:1])).rows == 1
    )

    batch_df = make.logs(
        spark,
        make.game(0, ortg=120.0),
        make.game(400, margin=1),
        make.game(400, margin=2),
        [{"team": "ASH"}],
    )
    load = table.insert_if_absent(batch_df, [F.desc("home_margin")])
    assert collect_sorted_values(table.read_load(load), "team", "home_margin") == [
        ("ASH", 2),
        ("BAY", 2),
        ("BAY", 5),
    ]
    assert collect_sorted_values(table.read().filter(~load.is_source), "ortg") == [None]
    assert (load.rows, table.insert_if_absent(batch_df).rows, table.read().count()) == (
        3,
        0,
        4,
    )


def test_retried_load_reports_same_row_count(spark, warehouse):
    attempts = [
        warehouse.game_logs.insert_if_absent(
            make.logs(spark, make.game(0)), load_id="one"
        )
        for _ in range(2)
    ]
    assert [attempt.rows for attempt in attempts] == [2, 2]
    assert warehouse.game_logs.read().count() == 2


def test_insert_if_absent_is_idempotent_for_undated_keys(spark, warehouse):
    logs_df = make.logs(spark, [{"game_id": "no date", "team": "ASH"}], make.game(0))
    assert [warehouse.game_logs.insert_if_absent(logs_df).rows for _ in range(2)] == [
        3,
        0,
    ]


def test_key_lookup_prunes_other_seasons(spark, warehouse):
    warehouse.game_logs.append(
        make.logs(spark, make.game(0), make.game(400), make.game(800))
    )
    pruned_df = warehouse.game_logs.read_near(
        make.logs(spark, make.game(0), make.game(800))
    )
    assert set(collect_sorted_values(pruned_df, "season")) == {2024, 2026}


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_load_leaves_table_unchanged(spark, warehouse, write):
    existing_df = make.logs(spark, make.game(0))
    warehouse.game_logs.append(existing_df)
    with pytest.raises(Exception, match="made-up failure"):
        getattr(warehouse.game_logs, write)(
            inject_task_failure(make.logs(spark, make.game(1), make.game(400)))
        )
    assert_rows_equal(warehouse.game_logs.read().select(LOG_COLUMNS), existing_df)


def test_table_can_be_replaced_with_subset_of_itself(spark, warehouse):
    warehouse.game_logs.append(make.logs(spark, make.game(0)))
    warehouse.game_logs.replace(warehouse.game_logs.read().filter("home"))
    assert collect_sorted_values(warehouse.game_logs.read(), "team") == ["ASH"]


def test_scratch_folder_is_unique_and_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch_folder(spark, "trial")
    assert scratch_folder(spark, "trial") != scratch_folder(spark, "trial")


def test_session_config_overrides_context_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    shared_dir = shared_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in shared_dir
    assert shared_folder(spark) == shared_dir


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_shared_folder_falls_back_to_spark_warehouse_dir(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    stub_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs:///tables"}
    )
    assert (
        shared_folder(stub_spark)
        == shared_folder(stub_spark)
        == "hdfs:///tables/courtline-scratch"
    )
    assert len(dirs) == 2


def test_cluster_session_requires_database_url():
    stub_spark = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf={})
    with pytest.raises(RuntimeError, match=jdbc.URL_SETTING), jdbc.session_database(
        stub_spark
    ):
        pass


@pytest.fixture
def database(spark):
    with jdbc.session_database(spark) as embedded_db:
        yield embedded_db


def test_database_rejects_invalid_load_atomically_but_tolerates_task_retry(
    spark, database
):
    for relation in (jdbc.GAME_LOGS, jdbc.ODDS):
        database.create(relation)
    assert (
        database.insert_if_absent(
            make.logs(spark, make.game(0), make.game(0)), jdbc.GAME_LOGS
        )
        == 2
    )
    for invalid_quote in (make.quote(0, point=1.0), make.quote(1)):
        with pytest.raises(Py4JJavaError, match="IntegrityConstraintViolation"):
            database.insert_if_absent(
                make.quotes(spark, make.quote(0), invalid_quote), jdbc.ODDS
            )
    assert database.read(jdbc.ODDS).count() == 0
