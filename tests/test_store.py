"""Year-partitioned store and delimited export on made-up rows."""

import glob
import os

from enrolkit.session import discard, materialize


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_only_stored_stages_are_discarded(spark, tmp_path):
    own = str(tmp_path / "own")
    spark.range(3).write.parquet(own)
    given, stage = spark.read.parquet(own), materialize(spark.range(5))
    folder = stage.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file://")
    assert os.path.isdir(folder)
    discard(stage, given)
    discard(stage)
    assert not os.path.exists(folder)
    assert given.count() == 3
