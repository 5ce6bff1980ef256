import time
from pathlib import Path

import pytest

from courtline.llm.execution import broadcast_if_small, checkpoint_and_clean_shuffles


def test_checkpoint_removes_shuffle_files_and_preserves_session_conf(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    shuffled_df = spark.range(1000).repartition(4, "id")
    checkpointed_df = checkpoint_and_clean_shuffles(shuffled_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - initial_files
    assert checkpointed_df.count() == 1000
    assert {name: spark.conf.get(name) for name in initial_conf} == initial_conf


@pytest.mark.parametrize(
    ("limit", "hinted"), [("2k", True), ("2047b", False), ("1GB", True), ("-1", False)]
)
def test_broadcast_hint_respects_auto_broadcast_threshold(
    spark, set_conf, limit, hinted
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": limit})
    df = spark.range(1)
    assert (broadcast_if_small(df, 2048) is not df) == hinted
