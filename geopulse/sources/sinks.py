"""Writers for tables and documents, and the matching CSV reader.

Every writer replaces earlier output at its path.  CSV options are set on both
sides so that names survive a round trip exactly: white space is kept, quotes
are doubled as in RFC 4180, an empty unquoted field is null and a quoted empty
field is an empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), dynamic: bool = False
) -> None:
    """Overwrite a Parquet table, optionally partitioned by columns.

    A partitioned write carries a rebalance hint on the partition columns:
    rows of one partition value meet in few tasks (few files per partition),
    while adaptive execution still splits a value that holds a large share of
    the rows.  ``dynamic`` replaces only the partitions present in ``df``.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite a CSV table with a header row and nulls as empty fields.

    ``single_file`` moves the finished rows into one part file, so that the work
    before it still runs in parallel, and drops their order; use it only for
    summaries whose size is bounded by weeks and districts, not by events.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV table written by write_csv with a declared schema."""
    opts = dict(_CSV_OPTIONS)
    opts["mode"] = "FAILFAST"
    # The parser hands an unquoted empty field over as the null marker and a
    # quoted one ("") as the empty string; a marker that cannot occur in text
    # keeps the two apart, so an empty name does not turn into null.
    opts["nullValue"] = "\u0000"
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).csv(path)


def release_file(spark: SparkSession, written: str, target: str) -> None:
    """Moves the one part file of a written folder to ``target``, replacing the file there in one step."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    source, goal = hadoop.Path(written), hadoop.Path(target)
    store = source.getFileSystem(conf)
    parts = [f.getPath() for f in store.listStatus(source) if f.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise ValueError(f"{written} holds {len(parts)} part files instead of one")
    rename = getattr(hadoop, "Options$Rename")
    options = spark._sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    store.mkdirs(goal.getParent())
    hadoop.FileContext.getFileContext(store.getUri(), conf).rename(parts[0], goal, options)
