"""Property graph jobs over ``people``, ``companies`` and ``relations``.

Vertices are people (label 'person') and companies (label 'company');
edges are relations rows (src, dst, label, since_year, weight).  Traversals
are joins; multi-hop search advances one frontier per join, deduplicated
against the vertices already reached.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.operators.components import connected_components
from loomwork.session import work_dir
from loomwork.sources.tables import table

START = "per-000000001"


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, name) of every person and company."""
    p = table(spark, data_dir, "people").select("id", F.lit("person").alias("label"), "name")
    c = table(spark, data_dir, "companies").select("id", F.lit("company").alias("label"), "name")
    return p.unionByName(c)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (src, dst, label); differing properties keep the greatest."""
    r = table(spark, data_dir, "relations")
    best = r.groupBy("src", "dst", "label").agg(F.max(F.struct("since_year", "weight")).alias("p"))
    return best.select("src", "dst", "label", F.col("p.since_year").alias("since_year"), F.col("p.weight").alias("weight"))


def graph_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Vertex and edge tables; two-way 'knows' edges mirrored, dangling edges dropped."""
    root = root or work_dir(spark, "graph_build")
    v = vertices(spark, data_dir)
    ids = v.select("id")
    e = (
        distinct_edges(spark, data_dir)
        .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    knows = e.filter(F.col("label") == "knows")
    mirror = knows.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "label", "since_year", "weight")
    mirror = mirror.join(knows.select("src", "dst", "label"), ["src", "dst", "label"], "left_anti")
    edges = e.select("src", "dst", "label", "since_year", "weight").unionByName(mirror)
    v.write.mode("overwrite").parquet(os.path.join(root, "vertices"))
    edges.write.mode("overwrite").parquet(os.path.join(root, "edges"))
    return spark.read.parquet(os.path.join(root, "edges"))


def graph_neighbors(spark: SparkSession, data_dir: str, industry: str = "Software") -> DataFrame:
    """People working at companies of one industry, with properties of both ends."""
    e = table(spark, data_dir, "relations").filter(F.col("label") == "works_at").groupBy("src", "dst").agg(
        F.max("since_year").alias("since_year")
    )
    p = table(spark, data_dir, "people").select(
        F.col("id").alias("src"), F.col("name").alias("person_name"), F.col("city").alias("person_city")
    )
    c = table(spark, data_dir, "companies").filter(F.col("industry") == industry).select(
        F.col("id").alias("dst"), F.col("name").alias("company_name")
    )
    j = e.join(p, "src").join(c, "dst")
    return j.select(F.col("src").alias("person_id"), "person_name", "person_city", F.col("dst").alias("company_id"),
                    "company_name", "since_year")


def graph_colleagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's count of other people employed by the same company.

    Per-company head counts come from one aggregation, so a company that
    employs a large share of the people is counted, not self-joined.
    """
    people = table(spark, data_dir, "people").select(F.col("id").alias("src"))
    emp = table(spark, data_dir, "relations").filter(F.col("label") == "works_at").select("src", "dst").distinct()
    emp = emp.join(people, "src", "left_semi")
    heads = emp.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    return emp.join(heads, "dst").select(F.col("src").alias("person_id"), F.col("dst").alias("company_id"),
                                         (F.col("n") - 1).alias("colleague_count"))


def graph_two_hop(spark: SparkSession, data_dir: str, start: str = START) -> DataFrame:
    """Friends of friends of one person, with the number of friends leading there."""
    knows = table(spark, data_dir, "relations").filter(F.col("label") == "knows").select("src", "dst").distinct()
    friends = knows.filter(F.col("src") == start).select(F.col("dst").alias("via"))
    hop = friends.join(knows.withColumnRenamed("src", "via"), "via").filter(F.col("dst") != start)
    return hop.groupBy(F.col("dst").alias("id")).agg(F.count_distinct("via").alias("via_count"))


def graph_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and total degree of every vertex, zero included."""
    v = vertices(spark, data_dir).select("id", F.col("label").alias("kind"))
    e = table(spark, data_dir, "relations").select("src", "dst", "label").distinct()
    out_d = e.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = e.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    j = v.join(out_d, "id", "left").join(in_d, "id", "left")
    o, i = F.coalesce("out_degree", F.lit(0)), F.coalesce("in_degree", F.lit(0))
    return j.select("id", "kind", o.alias("out_degree"), i.alias("in_degree"), (o + i).alias("degree"))


def graph_reachable(spark: SparkSession, data_dir: str, start: str = START, max_depth: int = 5) -> DataFrame:
    """Everyone reporting to ``start`` directly or indirectly, with their least depth.

    Breadth-first: each level joins the frontier to the edges and drops the
    vertices already reached, so cycles never repeat a vertex.
    """
    edges = table(spark, data_dir, "relations").filter(F.col("label") == "reports_to").select("src", "dst").distinct()
    edges = edges.cache()
    reached = spark.createDataFrame([(start, 0)], "id string, depth int")
    frontier = reached
    for depth in range(1, max_depth + 1):
        nxt = (
            frontier.select(F.col("id").alias("dst"))
            .join(edges, "dst")
            .select(F.col("src").alias("id"))
            .distinct()
            .join(reached.select("id"), "id", "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        nxt = nxt.checkpoint(eager=True)
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    edges.unpersist()
    return reached.filter(F.col("depth") > 0)


def graph_remove(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Relations without any edge touching a removed person (people with no age).

    The vertex table without the removed people is written alongside.
    """
    root = root or work_dir(spark, "graph_remove")
    people = table(spark, data_dir, "people")
    removed = people.filter(F.col("age").isNull()).select("id")
    kept_edges = (
        table(spark, data_dir, "relations")
        .join(removed.withColumnRenamed("id", "src"), "src", "left_anti")
        .join(removed.withColumnRenamed("id", "dst"), "dst", "left_anti")
    )
    vertices(spark, data_dir).join(removed, "id", "left_anti").write.mode("overwrite").parquet(
        os.path.join(root, "vertices")
    )
    return kept_edges.select("src", "dst", "label", "since_year", "weight")


def graph_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose source, target or both are not known vertices."""
    ids = vertices(spark, data_dir).select("id")
    e = table(spark, data_dir, "relations").groupBy("src", "dst", "label").agg(F.count(F.lit(1)).alias("row_count"))
    j = (
        e.join(ids.select(F.col("id").alias("src"), F.lit(True).alias("src_ok")), "src", "left")
        .join(ids.select(F.col("id").alias("dst"), F.lit(True).alias("dst_ok")), "dst", "left")
    )
    s_bad, d_bad = F.col("src_ok").isNull(), F.col("dst_ok").isNull()
    missing = F.when(s_bad & d_bad, "both").when(s_bad, "src").when(d_bad, "dst")
    return j.filter(s_bad | d_bad).select("src", "dst", "label", missing.alias("missing_end"), "row_count")


def friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b``: each friendship between two known people once, with the lesser id first."""
    people = table(spark, data_dir, "people")
    pairs = table(spark, data_dir, "relations").where("label = 'knows' AND src <> dst").select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()
    for end in "ab":
        pairs = pairs.join(people.select(F.col("id").alias(end)), end, "left_semi")
    return pairs.select("a", "b")


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with the group of people they are linked to by friendships, and its size."""
    group = F.coalesce("component", "id")
    people = table(spark, data_dir, "people").select("id").join(
        connected_components(friendships(spark, data_dir)), F.col("id") == F.col("node"), "left"
    ).select(F.col("id").alias("person_id"), group.alias("group_id"))
    return people.join(people.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("person_id", "group_id", "group_size")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests.

_V = "(SELECT id FROM people UNION ALL SELECT id FROM companies)"

GRAPH_BUILD_SQL = f"""
WITH e AS (SELECT src, dst, label, max({{'y': since_year, 'w': weight}}) AS p FROM relations GROUP BY ALL),
k AS (SELECT src, dst, label, p.y AS since_year, p.w AS weight FROM e
      WHERE src IN {_V} AND dst IN {_V})
SELECT * FROM k
UNION ALL
SELECT dst, src, label, since_year, weight FROM k a WHERE label = 'knows'
  AND NOT EXISTS (SELECT 1 FROM k b WHERE b.src = a.dst AND b.dst = a.src AND b.label = 'knows')
"""

GRAPH_NEIGHBORS_SQL = """
SELECT r.src AS person_id, p.name AS person_name, p.city AS person_city, r.dst AS company_id,
       c.name AS company_name, max(r.since_year) AS since_year
FROM relations r JOIN people p ON p.id = r.src JOIN companies c ON c.id = r.dst
WHERE r.label = 'works_at' AND c.industry = 'Software' GROUP BY ALL
"""

GRAPH_COLLEAGUES_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM relations WHERE label = 'works_at' AND src IN (SELECT id FROM people))
SELECT src AS person_id, dst AS company_id, count(*) OVER (PARTITION BY dst) - 1 AS colleague_count FROM e
"""

GRAPH_TWO_HOP_SQL = """
WITH k AS (SELECT DISTINCT src, dst FROM relations WHERE label = 'knows')
SELECT b.dst AS id, count(DISTINCT a.dst) AS via_count
FROM k a JOIN k b ON b.src = a.dst WHERE a.src = 'per-000000001' AND b.dst <> 'per-000000001' GROUP BY b.dst
"""

GRAPH_DEGREE_SQL = """
WITH v AS (SELECT id, 'person' AS kind FROM people UNION ALL SELECT id, 'company' FROM companies),
e AS (SELECT DISTINCT src, dst, label FROM relations),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY 1), i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1)
SELECT v.id, v.kind, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
       coalesce(o.n, 0) + coalesce(i.n, 0) AS degree
FROM v LEFT JOIN o USING (id) LEFT JOIN i USING (id)
"""

GRAPH_REACHABLE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM relations WHERE label = 'reports_to'),
r(id, depth) AS (SELECT 'per-000000001', 0 UNION SELECT e.src, r.depth + 1 FROM r JOIN e ON e.dst = r.id WHERE r.depth < 5)
SELECT id, CAST(min(depth) AS INTEGER) AS depth FROM r WHERE id <> 'per-000000001' GROUP BY id
"""

GRAPH_REMOVE_SQL = """
WITH x AS (SELECT id FROM people WHERE age IS NULL)
SELECT * FROM relations WHERE src NOT IN (SELECT id FROM x) AND dst NOT IN (SELECT id FROM x)
"""

GRAPH_DANGLING_EDGES_SQL = f"""
SELECT src, dst, label,
  CASE WHEN src NOT IN {_V} AND dst NOT IN {_V} THEN 'both' WHEN src NOT IN {_V} THEN 'src' ELSE 'dst' END AS missing_end,
  count(*) AS row_count
FROM relations WHERE src NOT IN {_V} OR dst NOT IN {_V} GROUP BY ALL
"""

FRIEND_GROUPS_SQL = """
WITH RECURSIVE k AS (SELECT DISTINCT src, dst FROM relations WHERE label = 'knows' AND src IN (SELECT id FROM people) AND dst IN (SELECT id FROM people)),
e AS (SELECT src, dst FROM k UNION SELECT dst, src FROM k),
r(id, other) AS (SELECT id, id FROM people UNION SELECT r.id, e.dst FROM r JOIN e ON e.src = r.other),
g AS (SELECT id AS person_id, min(other) AS group_id FROM r GROUP BY id)
SELECT person_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""
