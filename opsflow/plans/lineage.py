"""Lineage and feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsflow.functions.frames import shape
from opsflow.operators import feeds as FD
from opsflow.operators import lineage as LN
from opsflow.session import checkpoint_root
from opsflow.sources.files import append_lines
from opsflow.sources.tables import read_table

EDGE_COLUMNS = "job string, source_urn string, target_urn string"


def lineage_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset-to-dataset edges of every job's declared inputs and outputs."""
    return shape(LN.job_edges(read_table(spark, base_dir, "job_lineage")), EDGE_COLUMNS)


def write_edges(edges: DataFrame, path: str) -> None:
    """Write the edge table for the catalog."""
    edges.write.mode("overwrite").parquet(path)


def lineage_downstream_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dataset reachable from each dataset, with the shortest number of steps."""
    checkpoint_root(spark)
    edges = LN.job_edges(read_table(spark, base_dir, "job_lineage"))
    return shape(LN.downstream_closure(edges), "source_urn string, target_urn string, hops int")


def lineage_job_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run level of every job from declared lineage; null on or behind a cycle."""
    checkpoint_root(spark)
    return shape(LN.job_levels(read_table(spark, base_dir, "job_lineage")), "job string, level int")


LINE_COLUMNS = "response_id bigint, fetched_at timestamp_ntz, feed string, instruction_line string, info_line string"


def recipe_feed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two sentences about the first drink of each landed response."""
    return shape(FD.first_drink_lines(read_table(spark, base_dir, "feed_responses")), LINE_COLUMNS)


def append_feed_lines(lines: DataFrame, instruction_path: str, info_path: str) -> None:
    """Append the lines to the instruction and info text outputs."""
    append_lines(lines, "instruction_line", instruction_path)
    append_lines(lines, "info_line", info_path)


def feed_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The info feed, then the instruction feed, as one numbered list with duplicates kept."""
    checkpoint_root(spark)
    lines = FD.first_drink_lines(read_table(spark, base_dir, "feed_responses"))
    return shape(FD.combined_feed(lines), "seq bigint, part string, line string")


_URN_SQL = """
coalesce({e}.urn, CASE WHEN {e}.platform IS NOT NULL AND {e}.name IS NOT NULL THEN
  'urn:li:dataset:(urn:li:dataPlatform:' || {e}.platform || ','
  || CASE WHEN {e}.platform_instance IS NOT NULL THEN {e}.platform_instance || '.' || {e}.name ELSE {e}.name END
  || ',' || coalesce({e}.env, 'PROD') || ')' END)
"""

LINEAGE_EDGES_SQL = f"""
WITH i AS (SELECT job, {_URN_SQL.format(e='x')} AS u FROM (SELECT job, unnest(inlets) AS x FROM job_lineage)),
o AS (SELECT job, {_URN_SQL.format(e='x')} AS u FROM (SELECT job, unnest(outlets) AS x FROM job_lineage))
SELECT DISTINCT i.job, i.u AS source_urn, o.u AS target_urn FROM i JOIN o ON i.job = o.job
WHERE i.u IS NOT NULL AND o.u IS NOT NULL
"""

RECIPE_FEED_EXTRACT_SQL = """
WITH p AS (SELECT response_id, fetched_at, feed, TRY_CAST(body AS JSON) AS j FROM feed_responses),
d AS (SELECT response_id, fetched_at, feed, j -> '$.drinks[0]' AS x FROM p
      WHERE json_type(j, '$.drinks') = 'ARRAY' AND json_array_length(j, '$.drinks') > 0)
SELECT response_id, fetched_at, feed,
       'See how to prepare ' || coalesce(x ->> 'strDrink', 'None') || ': ' || coalesce(x ->> 'strInstructions', 'None')
         AS instruction_line,
       coalesce(x ->> 'strDrink', 'None') || ' is a(n) ' || coalesce(x ->> 'strAlcoholic', 'None')
         || ' cocktail from category ' || coalesce(x ->> 'strCategory', 'None') || '.' AS info_line
FROM d
"""

FEED_MERGE_SQL = f"""
WITH l AS ({RECIPE_FEED_EXTRACT_SQL}),
u AS (SELECT 0 AS p, 'info' AS part, fetched_at, response_id, info_line AS line FROM l
      UNION ALL SELECT 1, 'instructions', fetched_at, response_id, instruction_line FROM l)
SELECT row_number() OVER (ORDER BY p, fetched_at, response_id) AS seq, part, line FROM u
"""
