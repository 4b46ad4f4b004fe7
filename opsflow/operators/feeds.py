"""Recipe feed extraction and the combined feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.session import cut_lineage

DRINK = T.StructType([
    T.StructField("idDrink", T.StringType()),
    T.StructField("strDrink", T.StringType()),
    T.StructField("strInstructions", T.StringType()),
    T.StructField("strCategory", T.StringType()),
    T.StructField("strAlcoholic", T.StringType()),
])
RESPONSE = T.StructType([T.StructField("drinks", T.ArrayType(DRINK))])


def first_drink_lines(responses: DataFrame) -> DataFrame:
    """Two sentences about the first drink of each valid response; invalid JSON or no drinks gives no row.

    ``from_json`` in permissive mode turns malformed bodies into nulls instead of failing, and decodes JSON
    escapes, so escaped and literal non-ASCII text give the same line. Missing fields print as ``None``.
    """
    # as the only element of an array, a body followed by anything else is malformed
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(RESPONSE), {"mode": "PERMISSIVE"})
    parsed = responses.withColumn("_r", F.when(
        F.size(whole) == 1, F.get(whole, 0)))
    first = parsed.where(F.size(F.coalesce(F.col("_r.drinks"), F.array())) > 0).withColumn(
        "_d", F.get(F.col("_r.drinks"), 0)
    )

    def field(name: str):
        return F.coalesce(F.col(f"_d.{name}"), F.lit("None"))

    return first.select(
        "response_id", "fetched_at", "feed",
        F.concat(F.lit("See how to prepare "), field("strDrink"), F.lit(": "), field("strInstructions")).alias(
            "instruction_line"),
        F.concat(field("strDrink"), F.lit(" is a(n) "), field("strAlcoholic"), F.lit(" cocktail from category "),
                 field("strCategory"), F.lit(".")).alias("info_line"),
    )


def combined_feed(lines: DataFrame) -> DataFrame:
    """Info lines, then instruction lines, each in (fetched_at, response_id) order, numbered from 1.

    The numbering is a global order, computed as a range-partitioned sort followed by per-partition offsets:
    ``row_number`` inside each sorted partition plus the row counts of the partitions before it. Only those
    counts (one per partition) reach the driver, so no single task holds the whole feed. The sorted rows are
    checkpointed once, so the counts and the numbering read the same partitions.
    """
    parts = lines.select(F.lit(0).alias("_p"), F.lit("info").alias("part"), "fetched_at", "response_id",
                         F.col("info_line").alias("line")).unionByName(
        lines.select(F.lit(1).alias("_p"), F.lit("instructions").alias("part"), "fetched_at", "response_id",
                     F.col("instruction_line").alias("line")))
    order = ["_p", "fetched_at", "response_id"]
    ordered = cut_lineage(parts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_part", F.spark_partition_id()))
    sizes = sorted((r["_part"], r["count"]) for r in ordered.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.append((part, running))
        running += count
    before = ordered.sparkSession.createDataFrame(offsets, "_part int, _before long")
    local = ordered.withColumn("_i", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return local.join(F.broadcast(before), "_part").select((F.col("_before") + F.col("_i")).alias("seq"), "part", "line")
