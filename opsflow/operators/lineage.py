"""Lineage: dataset identifiers, job edges, downstream closure and job run levels.

The graph is handled as edge tables. Closure and levels are fixpoint iterations: every round is one
distributed join and aggregation, and the round's result is checkpointed to the shared checkpoint folder so
the plan stays short however many rounds the graph needs. The driver only learns whether a round found anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.session import cut_lineage

URN_PREFIX = "urn:li:dataset:(urn:li:dataPlatform:"
DEFAULT_ENV = "PROD"
#: Rows that one task of the closure's joins makes, about.
TASK_ROWS = 250_000


def dataset_urn(entry: Column) -> Column:
    """The entry's ``urn`` when set, else one built from platform, instance-qualified name and environment.

    Null when neither a urn nor both platform and name are present.
    """
    name = F.when(entry["platform_instance"].isNotNull(), F.concat(entry["platform_instance"], F.lit("."), entry["name"])).otherwise(entry["name"])
    built = F.when(
        entry["platform"].isNotNull() & entry["name"].isNotNull(),
        F.concat(F.lit(URN_PREFIX), entry["platform"], F.lit(","), name, F.lit(","),
                 F.coalesce(entry["env"], F.lit(DEFAULT_ENV)), F.lit(")")),
    )
    return F.coalesce(entry["urn"], built)


def _urns(array_col: str) -> Column:
    return F.array_compact(F.transform(F.coalesce(F.col(array_col), F.array()), dataset_urn))


def job_edges(job_lineage: DataFrame) -> DataFrame:
    """Distinct (job, source_urn, target_urn) for every inlet and outlet of the same job.

    Inlets and outlets are exploded one after the other, so no row ever holds all pairs of a job.
    """
    sources = job_lineage.select("job", _urns("outlets").alias("_out"), F.explode(_urns("inlets")).alias("source_urn"))
    return sources.select("job", "source_urn", F.explode("_out").alias("target_urn")).distinct()


def job_datasets(job_lineage: DataFrame, side: str) -> DataFrame:
    """Distinct (job, urn) for the ``inlets`` or ``outlets`` side."""
    return job_lineage.select("job", F.explode(F.array_distinct(_urns(side))).alias("urn"))


def downstream_closure(edges: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """All (source, target) pairs joined by a path of one or more edges, with the shortest path length.

    Path doubling: once all shortest paths of up to ``reach`` edges are known, each one of up to twice that is a known path of
    exactly ``reach`` edges continued by a known path. So each round joins only those, a length once found is final, and paths of
    any length are complete after about the logarithm of the longest one.

    A few paths can be continued in very many ways. So each round first counts the rows that its join will make, and joins in as
    many tasks as leave about ``task_rows`` of them to each.
    """
    pair = ["source_urn", "target_urn"]
    paths = cut_lineage(edges.select(*pair, F.lit(1).alias("hops")).distinct())
    reach = 1
    while rows := _joined_rows(paths.where(F.col("hops") == reach), paths):
        joined = _joined(paths.where(F.col("hops") == reach), paths, 1 + rows // task_rows)
        found = joined.groupBy(*pair).agg(F.min("hops").alias("_found"))
        paths = cut_lineage(paths.join(found, pair, "full").select(*pair, F.coalesce("hops", "_found").alias("hops")))
        reach *= 2
    return paths


def _joined_rows(first: DataFrame, second: DataFrame) -> int:
    """How many rows ``_joined`` makes: per dataset, the paths that end there times those that start there."""
    ends = first.groupBy(F.col("target_urn").alias("urn")).agg(F.count("*").alias("_in"))
    starts = second.groupBy(F.col("source_urn").alias("urn")).agg(F.count("*").alias("_out"))
    return ends.join(starts, "urn").agg(F.sum(F.col("_in") * F.col("_out"))).first()[0] or 0


def _joined(first: DataFrame, second: DataFrame, tasks: int) -> DataFrame:
    """Paths of ``first`` continued by those of ``second``."""
    onward = second.select(F.col("source_urn").alias("target_urn"), F.col("target_urn").alias("_end"), F.col("hops").alias("_more"))
    return first.repartition(tasks, "target_urn").join(onward.repartition(tasks, "target_urn"), "target_urn").select(
        "source_urn", F.col("_end").alias("target_urn"), (F.col("hops") + F.col("_more")).alias("hops"))


def _union(parts: list[DataFrame]) -> DataFrame:
    """Union of checkpointed round results; each part is a plain scan of its checkpoint files."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def job_levels(job_lineage: DataFrame) -> DataFrame:
    """Run level per job: 0 without upstream jobs, else one more than the highest upstream level; null on or
    behind a dependency cycle. Job J depends on K (K != J) when K writes one of J's inputs.

    Works on (job, dataset) rows only: per dataset it keeps the writer count still unassigned and the two
    highest assigned levels, so the reader/writer pairs of a shared dataset are never formed. A job becomes ready right after
    the last of the jobs before it, so a round looks only at readers of what the last round's jobs write.
    """
    jobs = job_lineage.select("job").distinct()
    inputs = job_datasets(job_lineage, "inlets")
    writes = job_datasets(job_lineage, "outlets")
    own = writes.select("job", "urn", F.lit(1).alias("_own"))
    reads = inputs.join(own, ["job", "urn"], "left").select("job", "urn", F.coalesce("_own", F.lit(0)).alias("_own"))
    reads = cut_lineage(reads)
    writer_count = writes.groupBy("urn").agg(F.count(F.lit(1)).alias("_writers"))
    has_upstream = reads.join(writer_count, "urn").where(F.col("_writers") - F.col("_own") > 0).select("job").distinct()
    assigned = [cut_lineage(jobs.join(has_upstream, "job", "left_anti").select("job", F.lit(0).alias("level")))]
    levels = assigned[0]
    ready = levels
    while not ready.isEmpty():
        fresh = writes.join(ready.select("job"), "job", "left_semi").select("urn").distinct()
        readers = reads.join(fresh, "urn", "left_semi").select("job").distinct().join(levels.select("job"), "job", "left_anti")
        needed = reads.join(readers, "job", "left_semi")
        w = writes.join(needed.select("urn"), "urn", "left_semi").join(levels, "job", "left")
        top = w.groupBy("urn").agg(
            F.count_if(F.col("level").isNull()).alias("_open"),
            F.max("level").alias("_top"),
            F.max_by("job", "level").alias("_top_job"),
        )
        second = w.join(top.select("urn", "_top_job"), "urn").where(F.col("job") != F.col("_top_job")).groupBy(
            "urn").agg(F.max("level").alias("_second"))
        stats = top.join(second, "urn", "left")
        pending = needed.join(stats, "urn")
        per = pending.select(
            "job",
            (F.col("_open") - F.col("_own")).alias("_open_others"),
            F.when(F.col("_top_job") != F.col("job"), F.col("_top")).otherwise(F.col("_second")).alias("_up"),
        ).groupBy("job").agg(F.sum("_open_others").alias("_open"), F.max("_up").alias("_up"))
        ready = cut_lineage(per.where((F.col("_open") == 0) & F.col("_up").isNotNull()).select(
            "job", (F.col("_up") + 1).alias("level")
        ))
        assigned.append(ready)
        levels = _union(assigned)
    return jobs.join(levels, "job", "left")
