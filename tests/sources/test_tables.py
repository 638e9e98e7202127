import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from assayer.jobs.streams.jobs import stream_distinct_purchases
from assayer.plans.lineage import materialize
from assayer.sources.files import scratch_scope, get_shared_folder
from assayer.sources.schemas import TABLE_SCHEMAS
from assayer.sources.tables import read_table
from tests.support import write_tables


@pytest.mark.parametrize("name", TABLE_SCHEMAS)
def test_declared_schemas_match_parquet_files(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    assert (
        read_table(spark, data_dir, name).dtypes
        == spark.read.parquet(f"{data_dir}/{name}.parquet").dtypes
    )


def test_rejects_unknown_table(spark, data_root):
    with pytest.raises(ValueError, match="refunds"):
        read_table(spark, data_root, "refunds")


def test_stream_reads_backdated_file_from_path_with_glob_characters(spark, tmp_path):
    data_dir = tmp_path / "in [1] {a}"
    stream_distinct_purchases(
        spark,
        write_tables(data_dir, purchase_summary=[{"user_id": 1}]),
        tmp_path / "out",
    )
    write_tables(data_dir, "restored", purchase_summary=[{"user_id": 2}])
    os.utime(data_dir / "purchase_summary.parquet/restored.parquet", (1e9, 1e9))
    assert stream_distinct_purchases(spark, data_dir, tmp_path / "out").count() == 2


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with scratch_scope(spark):
            inner_file = write_scratch_file()
        assert outer_file.exists() and not inner_file.exists()
    assert unscoped_file.exists() and not outer_file.exists()


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_falls_back_to_warehouse_dir():
    conf = {"spark.sql.warehouse.dir": "hdfs://tables/"}
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(SimpleNamespace(conf=conf, sparkContext=spark_context))
        == "hdfs://tables/_checkpoints"
    )
