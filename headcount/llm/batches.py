"""How much text is handed to a Python worker at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

UNSET = "67108864b"  # Spark's own limit, which stands where nobody chose one


def limit_batches(spark: SparkSession) -> None:
    """From now on the session hands rows to Python in batches of about 8 MB, or of one longer text.

    Without it a batch of long texts takes ten times as much, several times
    over in each worker and its executor.  A limit that the user set stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key) == UNSET:
        spark.conf.set(key, "8m")
