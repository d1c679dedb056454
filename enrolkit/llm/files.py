"""Binary files in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from enrolkit.session import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Address of a new folder for the files of one run; all executors have to reach it."""
    root = work_root(spark)
    return f"{root if ':' in root else 'file://' + root}/{name}-{uuid.uuid4().hex}"
