from pathlib import Path
from unittest.mock import Mock

import pytest

from tablewright.plans.workspace import (
    new_scratch_path,
    materialize,
    get_checkpoint_dir,
)
from tests.helpers import assert_rows_equal


def session_without_setting(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = session_without_setting("yarn")
    spark.conf.get.return_value = "hdfs:///shared/"
    first_path = new_scratch_path(spark, "lines")
    second_path = new_scratch_path(spark, "lines")
    assert first_path != second_path and first_path.startswith("hdfs:///shared/lines-")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_setting("yarn"))


def test_local_mode_falls_back_to_local_checkpoint_dir():
    spark = session_without_setting("local[2]")
    checkpoint_dir = get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_materialized_dataframe_is_independent_of_its_source(spark, tmp_path):
    source_path = tmp_path / "numbers.txt"
    source_path.write_text("1\n2\n")
    materialized_df = materialize(spark.read.text(str(source_path)))
    source_path.write_text("")
    assert_rows_equal(materialized_df, [("1",), ("2",)])
