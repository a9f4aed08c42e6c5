"""Tests for Spark session configuration handling."""

from placetally.session import apply_defaults
from placetally.sources.storage import Scratch


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "9m")
    apply_defaults(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "9m"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_scratch_writes_under_shared_checkpoint_dir(spark):
    with Scratch(spark) as scratch:
        files = scratch.keep(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)
