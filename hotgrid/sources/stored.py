"""Tables that a job writes between its steps, in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hotgrid.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the session's shared folder and read it back.

    This cuts the lineage: later steps re-read the files if executors are lost,
    and results that depend on the order of rows stay the same.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back.stored_path = path
    return back


def discard(table: DataFrame) -> None:
    """Delete the files of a table that `stored` returned; nothing may read it afterwards."""
    context = table.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table.stored_path)
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
