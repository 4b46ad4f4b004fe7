"""Lineage closure and run levels against brute force on built graphs (made up for the test)."""

from collections import deque

from opsflow.operators import lineage as LN


def ds(name):
    return {"platform": "mysql", "name": name, "env": None, "platform_instance": None, "urn": None}


def graph(spark, jobs):
    rows = [(j, None, [ds(x) for x in ins], [ds(x) for x in outs]) for j, ins, outs in jobs]
    from opsflow.sources.tables import JOB_LINEAGE

    return spark.createDataFrame(rows, JOB_LINEAGE)


JOBS = [
    ("j1", ["a"], ["b"]), ("j2", ["b"], ["c", "d"]), ("j3", ["c"], ["a"]),  # cycle a -> b -> c -> a
    ("j4", ["x"], ["y"]), ("j5", ["y"], ["z"]), ("j6", ["z", "y"], ["w"]), ("j7", ["w"], ["w"]),
    ("j8", [], ["x"]), ("j9", ["d"], ["e"]), ("j10", ["q"], []),
]


def urn(name):
    return f"urn:li:dataset:(urn:li:dataPlatform:mysql,{name},PROD)"


def brute_closure():
    edges = {}
    for _, ins, outs in JOBS:
        for i in ins:
            for o in outs:
                edges.setdefault(i, set()).add(o)
    out = {}
    for s in edges:
        seen, todo = {}, deque((t, 1) for t in edges[s])
        while todo:
            node, h = todo.popleft()
            if node in seen:
                continue
            seen[node] = h
            todo.extend((t, h + 1) for t in edges.get(node, ()))
        for t, h in seen.items():
            out[(urn(s), urn(t))] = h
    return out


def brute_levels():
    writers = {}
    for j, _, outs in JOBS:
        for o in outs:
            writers.setdefault(o, set()).add(j)
    deps = {j: {k for i in ins for k in writers.get(i, ()) if k != j} for j, ins, _ in JOBS}
    level = {}
    changed = True
    while changed:
        changed = False
        for j, ks in deps.items():
            if j not in level and all(k in level for k in ks):
                level[j] = 0 if not ks else 1 + max(level[k] for k in ks)
                changed = True
    return {j: level.get(j) for j in deps}


def test_closure_matches_breadth_first_search(spark):
    edges = LN.job_edges(graph(spark, JOBS))
    got = {(r.source_urn, r.target_urn): r.hops for r in LN.downstream_closure(edges).collect()}
    assert got == brute_closure()
    assert got[(urn("a"), urn("a"))] == 3


def test_levels_match_kahn(spark):
    got = {r.job: r.level for r in LN.job_levels(graph(spark, JOBS)).collect()}
    assert got == brute_levels()
    assert got["j7"] == 4 and got["j1"] is None and got["j9"] is None and got["j10"] == 0


def test_urn_forms(spark):
    rows = [("j", None, [{"platform": "mysql", "name": "t", "env": None, "platform_instance": "core", "urn": None},
                         {"platform": None, "name": "t", "env": "DEV", "platform_instance": None, "urn": None},
                         {"platform": None, "name": None, "env": None, "platform_instance": None, "urn": "urn:given"}],
             [{"platform": "pg", "name": "o", "env": "DEV", "platform_instance": None, "urn": None}])]
    df = graph(spark, [])
    df = spark.createDataFrame(rows, df.schema)
    got = {(r.source_urn, r.target_urn) for r in LN.job_edges(df).collect()}
    target = "urn:li:dataset:(urn:li:dataPlatform:pg,o,DEV)"
    assert got == {("urn:li:dataset:(urn:li:dataPlatform:mysql,core.t,PROD)", target), ("urn:given", target)}


def test_closure_and_levels_of_a_long_chain_are_complete(spark):
    from opsflow.operators.lineage import downstream_closure

    edges = spark.createDataFrame([(f"d{i:02}", f"d{i + 1:02}") for i in range(24)], "source_urn string, target_urn string")
    got = {(r.source_urn, r.target_urn, r.hops) for r in downstream_closure(edges).collect()}
    assert got == {(f"d{i:02}", f"d{j:02}", j - i) for i in range(25) for j in range(i + 1, 25)}


def test_closure_joins_in_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    """Forty datasets feed a shared one, and forty come from it: 1,600 paths out of 80 edges."""
    edges = [(f"in{i}", "hub") for i in range(40)] + [("hub", f"out{i}") for i in range(40)]
    joined, tasks = LN._joined, []

    def counted(first, second, n):
        tasks.append(n)
        return joined(first, second, n)

    monkeypatch.setattr(LN, "_joined", counted)
    found = LN.downstream_closure(spark.createDataFrame(edges, "source_urn string, target_urn string"), task_rows=100)
    want = {(s, t, 1) for s, t in edges} | {(f"in{i}", f"out{j}", 2) for i in range(40) for j in range(40)}
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert tasks == [17]
