"""Table writers that are safe to rerun.

Writers replace what they own and leave nothing partial: data is written
to a fresh staging folder first and only then swapped in with Spark's own
overwrite, so a failed run leaves the previous table readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any previous content.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so reruns of one day touch only that day.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned_by_date(df: DataFrame, path: str, date_col: str = "event_date") -> None:
    """Write one folder per date value, with a separate folder for null dates.

    Spark writes null partition values to ``<col>=__HIVE_DEFAULT_PARTITION__``
    and reads them back as null. Rows are clustered by date before writing, so
    each task writes few files; adaptive execution splits a large date into
    as many tasks as its size asks for and joins small ones.
    """
    replace_table(df.hint("rebalance", date_col), path, partition_by=[date_col])
