"""Delimited files, JSON-lines document collections and text lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.session import scratch_dir

# Text layout shared by the writer and the reader so that a round trip is exact: quotes doubled, blanks kept,
# null written as an unquoted empty field and the empty string as "", times to the microsecond.
_TS_NTZ = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_TS = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
_NULL_ON_READ = "\u0000\u0001null\u0001\u0000"
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": _TS_NTZ,
    "timestampFormat": _TS,
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as headed delimited text; every part file carries the header line."""
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("sep", sep)
        .option("header", "true")
        .option("quoteAll", "false")
        .csv(path)
    )


def write_one_file(df: DataFrame, path: str, sep: str = ",") -> str:
    """Write ``df`` as one headed delimited file at ``path``, replacing that file in one step.

    One task writes the file, so keep this for results that a person or another program picks up. Returns a folder from which
    Spark reads the same file: it can't open names with colons on every file system, and some forbid them.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, "one-file")
    write_delimited(df.repartition(1), folder, sep)
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    conf.set("fs.AbstractFileSystem.file.impl", "org.apache.hadoop.fs.local.RawLocalFs")  # the other can't name a colon's checksum
    written = fs.Path(folder).getFileSystem(conf).globStatus(fs.Path(f"{folder}/part-*"))[0].getPath()
    target = path.rpartition("/")[0]
    store = fs.Path(target).getFileSystem(conf)
    store.mkdirs(fs.Path(target))
    files = fs.FileContext.getFileContext(store.getUri(), conf)
    beside = fs.Path(f"{target}/_{uuid.uuid4().hex}")  # on the target's own file system, so that a rename will do
    files.util().copy(written, beside)
    overwrite = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    overwrite[0] = fs.Options.Rename.OVERWRITE
    files.rename(beside, fs.Path(path), overwrite)
    return folder


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", empty_as_null: bool = False
) -> DataFrame:
    """Read headed delimited text with a declared schema, matching columns by name.

    The header must name exactly the declared columns (in any order); a missing or extra column raises.
    ``empty_as_null`` reads empty text as null, as a pandas reader would.
    """
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    if not first:
        return spark.createDataFrame([], schema)
    header = first[0][0].split(sep)
    declared = [f.name for f in schema.fields]
    if sorted(header) != sorted(declared) or len(set(header)) != len(header):
        missing = sorted(set(declared) - set(header))
        extra = sorted(set(header) - set(declared))
        raise ValueError(f"{path}: header does not match the schema (missing {missing}, extra {extra})")
    by_name = {f.name: f for f in schema.fields}
    file_schema = T.StructType([by_name[n] for n in header])
    # An unquoted empty field comes back as the sentinel and so as null; a quoted one as the empty string.
    options = dict(_CSV_OPTIONS, emptyValue="", nullValue=_NULL_ON_READ)
    df = (
        spark.read.options(**options)
        .option("sep", sep)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(file_schema)
        .csv(path)
    )
    if empty_as_null:
        df = df.select(
            *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
              for f in file_schema.fields]
        )
    return df.select(*declared)


def write_documents(df: DataFrame, path: str, key: str, partition_by: list[str] | None = None,
                    mode: str = "overwrite") -> None:
    """Write rows as JSON lines, one document per row with ``key`` as the document key ``_id``.

    With ``partition_by`` and dynamic partition overwrite, rewriting one id range replaces that range only.
    """
    others = [c for c in df.columns if c != key and c not in (partition_by or [])]
    docs = df.select(F.col(key).alias("_id"), *others, *(partition_by or []))
    if partition_by:
        docs = docs.hint("rebalance", *partition_by)
    writer = docs.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("timestampNTZFormat", _TS_NTZ).json(path)


def append_lines(df: DataFrame, column: str, path: str) -> None:
    """Append one text line per row of ``column``."""
    df.select(F.col(column).alias("value")).write.mode("append").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)
