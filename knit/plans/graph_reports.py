"""Reports over the follow graph built on the triangle operators.

Unless stated otherwise these use the *simple undirected* follow graph: two
distinct accounts are joined when either follows the other, and self-follows
and repeats are ignored.  ``k(v)`` is the number of neighbors.  Jobs that
reuse the clustering job's per-account result say so; there a self-follow
counts once in the degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from knit.functions.columns import safe_ratio, timestamp_month
from knit.operators import clustering as C
from knit.operators import graph as G
from knit.operators import triangles as T
from knit.plans.follow_graph import FOLLOW_ARCS_SQL, graph_ctes, local_clustering_of, local_clustering_sql
from knit.sources.tables import follow_arcs, follows_before, read_follow_arcs, read_table


def simple_fonl(arcs: DataFrame) -> DataFrame:
    """Ordered neighbor lists of the simple graph: ``degree`` is ``k``."""
    return G.ordered_neighbor_lists(arcs, drop_self_loops=True)


def transitivity_of(arcs: DataFrame) -> DataFrame:
    """``triangles, wedges, transitivity`` of the simple graph of ``arcs``."""
    fonl = simple_fonl(arcs)
    return C.transitivity(T.total_triangles(fonl), C.wedge_count(fonl))


def transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook global clustering: share of connected triples that close."""
    return transitivity_of(read_follow_arcs(spark, data_dir))


def average_local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean local clustering over all accounts and over those with degree >= 2."""
    return C.average_local_clustering(local_clustering_of(read_follow_arcs(spark, data_dir)))


def degrees_with_isolated(arcs: DataFrame) -> DataFrame:
    """``vertex, degree`` of the simple graph for every id in ``arcs``; ids whose
    only arcs are self-loops have degree 0."""
    a = G.distinct_arcs(arcs, symmetrize=True)
    return a.groupBy(F.col("src").alias("vertex")).agg(
        F.count(F.when(F.col("src") != F.col("dst"), 1)).alias("degree")
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of accounts per undirected degree: ``degree, accounts``."""
    deg = degrees_with_isolated(read_follow_arcs(spark, data_dir))
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("accounts"))


def degree_bucket(degree):
    """``floor(log2(degree))`` for ``degree >= 1``, exactly: the binary length minus one."""
    return (F.length(F.bin(degree)) - 1).cast("int")


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean local clustering per power-of-two degree bucket:
    ``bucket, min_degree, accounts, mean_lcc, triangles``."""
    local = local_clustering_of(read_follow_arcs(spark, data_dir)).where(F.col("degree") >= 1)
    return (
        local.groupBy(degree_bucket(F.col("degree")).alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.avg("lcc").alias("mean_lcc"),
            F.sum("triangles").cast("long").alias("triangles"),
        )
        .select("bucket", F.expr("shiftleft(CAST(1 AS BIGINT), bucket)").alias("min_degree"), "accounts", "mean_lcc", "triangles")
    )


def normalized_country(col):
    """Country code trimmed and upper-cased; null or empty becomes ``UNKNOWN``."""
    c = F.upper(F.trim(col))
    return F.when(c.isNull() | (c == ""), F.lit("UNKNOWN")).otherwise(c)


def _clustering_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    local = local_clustering_of(read_follow_arcs(spark, data_dir))
    accounts = read_table(spark, data_dir, "accounts").select(F.col("account_id").alias("vertex"), "country")
    return local.join(accounts, "vertex")


def clustering_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: ``country, accounts, mean_lcc, triangles``."""
    j = _clustering_with_accounts(spark, data_dir)
    return j.groupBy(normalized_country(F.col("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("lcc").alias("mean_lcc"), F.sum("triangles").cast("long").alias("triangles")
    )


def clustering_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent through the country lookup: ``continent, accounts, mean_lcc, triangles``."""
    j = _clustering_with_accounts(spark, data_dir).withColumn("code", F.upper(F.trim(F.col("country"))))
    countries = read_table(spark, data_dir, "countries").select(F.col("country_code").alias("code"), "continent")
    j = j.join(countries, "code", "left")
    return j.groupBy(F.coalesce(F.col("continent"), F.lit("UNKNOWN")).alias("continent")).agg(
        F.count(F.lit(1)).alias("accounts"), F.avg("lcc").alias("mean_lcc"), F.sum("triangles").cast("long").alias("triangles")
    )


def reciprocated_arcs(arcs: DataFrame) -> DataFrame:
    """Distinct arcs between different ids with ``mutual``: whether the
    reverse arc exists.  One aggregation over both orientations of each pair,
    so there is no self-join."""
    a = arcs.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    pair = a.select(
        "src",
        "dst",
        F.least("src", "dst").alias("lo"),
        F.greatest("src", "dst").alias("hi"),
    )
    w = Window.partitionBy("lo", "hi")
    return pair.select("src", "dst", (F.count(F.lit(1)).over(w) == 2).alias("mutual"))


def account_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per following account: ``account_id, following, mutual, reciprocity``."""
    r = reciprocated_arcs(read_follow_arcs(spark, data_dir))
    return (
        r.groupBy(F.col("src").alias("account_id"))
        .agg(F.count(F.lit(1)).alias("following"), F.count(F.when(F.col("mutual"), 1)).alias("mutual"))
        .withColumn("reciprocity", F.col("mutual") / F.col("following"))
    )


def global_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct follow arcs that are returned: ``arcs, mutual_arcs, reciprocity``."""
    r = reciprocated_arcs(read_follow_arcs(spark, data_dir))
    return r.agg(
        F.count(F.lit(1)).alias("arcs"), F.count(F.when(F.col("mutual"), 1)).alias("mutual_arcs")
    ).withColumn("reciprocity", safe_ratio(F.col("mutual_arcs"), F.col("arcs")))


def mutual_arcs(arcs: DataFrame) -> DataFrame:
    """Arcs ``u -> v`` whose reverse also exists, between different ids."""
    return reciprocated_arcs(arcs).where(F.col("mutual")).select("src", "dst")


def mutual_follow_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering on the graph of mutual follows: ``vertex, degree, triangles, lcc``."""
    return local_clustering_of(mutual_arcs(read_follow_arcs(spark, data_dir)))


def active_arcs(follows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Follow arcs whose two ends are accounts with status ``active``."""
    active = accounts.where(F.lower(F.trim(F.col("status"))) == "active").select("account_id").distinct()
    arcs = follow_arcs(follows)
    arcs = arcs.join(active.select(F.col("account_id").alias("src")), "src", "left_semi")
    return arcs.join(active.select(F.col("account_id").alias("dst")), "dst", "left_semi").select("src", "dst")


def active_graph_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering of the follow graph among active accounts only."""
    arcs = active_arcs(read_table(spark, data_dir, "follows"), read_table(spark, data_dir, "accounts"))
    return local_clustering_of(arcs)


def message_arcs(messages: DataFrame) -> DataFrame:
    """Sender to each distinct recipient, without self-addressed links."""
    return (
        messages.select(F.col("sender_id").alias("src"), F.explode(F.array_distinct("recipient_ids")).alias("dst"))
        .where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
    )


def message_graph_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clustering of who-mails-whom: ``vertex, degree, triangles, lcc``."""
    return local_clustering_of(message_arcs(read_table(spark, data_dir, "messages")))


def clustering_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """One graph per follow origin, all in one run:
    ``origin, vertices, edges, triangles, transitivity``.

    Vertices are ``struct<origin, id>``, so the triangle pipeline runs once.
    An id that only follows itself in an origin is a vertex without ties.
    """
    follows = read_table(spark, data_dir, "follows")
    tagged = (
        follows.where(F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull())
        .select(
            F.struct("origin", F.col("follower_id").alias("id")).alias("src"),
            F.struct("origin", F.col("followee_id").alias("id")).alias("dst"),
        )
    )
    fonl = simple_fonl(tagged)
    k = F.col("degree").cast("long")
    per_origin = degrees_with_isolated(tagged).groupBy(F.col("vertex.origin").alias("origin")).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.shiftright(F.sum(k), 1).alias("edges"),
        F.sum(F.shiftright(k * (k - 1), 1)).alias("wedges"),
    )
    tri = T._closed(fonl).groupBy(F.col("a.origin").alias("of_origin")).agg(
        F.sum(F.size("closing")).cast("long").alias("triangles")
    )
    t = F.coalesce(F.col("triangles"), F.lit(0).cast("long"))
    return per_origin.join(tri, F.col("origin").eqNullSafe(F.col("of_origin")), "left").select(
        "origin", "vertices", "edges", t.alias("triangles"), safe_ratio(3 * t, F.col("wedges")).alias("transitivity")
    )


def clustering_as_of(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Local clustering of the follow graph as it stood at ``cutoff`` (UTC):
    rows with a known follow time before it, however late they were ingested."""
    follows = follows_before(read_table(spark, data_dir, "follows"), cutoff)
    return local_clustering_of(follow_arcs(follows))


def clustering_change(
    spark: SparkSession, data_dir: str, before: str = "2023-01-01 00:00:00", after: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Per account, local clustering at two times and its change:
    ``vertex, degree_before, lcc_before, degree_after, lcc_after, delta``."""
    follows = read_table(spark, data_dir, "follows")
    b = local_clustering_of(follow_arcs(follows_before(follows, before))).select(
        "vertex", F.col("degree").alias("degree_before"), F.col("lcc").alias("lcc_before")
    )
    a = local_clustering_of(follow_arcs(follows_before(follows, after))).select(
        "vertex", F.col("degree").alias("degree_after"), F.col("lcc").alias("lcc_after")
    )
    return b.join(a, "vertex", "full_outer").select(
        "vertex", "degree_before", "lcc_before", "degree_after", "lcc_after",
        (F.col("lcc_after") - F.col("lcc_before")).alias("delta"),
    )


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every undirected tie: ``u, v, support``."""
    arcs = read_follow_arcs(spark, data_dir)
    return T.edge_triangle_support(G.undirected_edges(arcs), simple_fonl(arcs))


def edge_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge clustering coefficient: ``u, v, support, coefficient`` with
    ``coefficient = support / (min(k(u), k(v)) - 1)``, null when that minimum is 1."""
    arcs = read_follow_arcs(spark, data_dir)
    fonl = simple_fonl(arcs)
    support = T.edge_triangle_support(G.undirected_edges(arcs), fonl)
    deg = fonl.select("vertex", "degree")
    j = support.join(deg.select(F.col("vertex").alias("u"), F.col("degree").alias("ku")), "u").join(
        deg.select(F.col("vertex").alias("v"), F.col("degree").alias("kv")), "v"
    )
    m = F.least("ku", "kv")
    return j.select(
        "u", "v", "support", F.when(m > 1, F.col("support") / (m - 1).cast("double")).alias("coefficient")
    )


def account_brokerage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each account's neighbors know each other, by Burt's network constraint:
    ``vertex, degree, constraint_score``.  Accounts that link separate circles score lowest."""
    return C.network_constraint(read_follow_arcs(spark, data_dir))


def four_clique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of 4-cliques and of triangles: ``cliques, triangles``.

    A 4-clique ``a < b < c < d`` (by rank) is a triangle ``(a, b, c)`` whose
    closing list, which already holds the common higher neighbors of ``a`` and
    ``b``, shares ``d`` with ``H(c)``; so each clique is counted once.
    """
    fonl = simple_fonl(read_follow_arcs(spark, data_dir))
    closed = T._closed(fonl)
    tri = closed.select("closing", F.explode("closing").alias("c"))
    hc = fonl.where(F.size("higher") > 0).select(F.col("vertex").alias("c"), F.col("higher").alias("hc"))
    cliques = tri.join(hc.hint("shuffle_hash"), "c").agg(
        F.coalesce(F.sum(F.size(F.array_intersect("closing", "hc"))), F.lit(0)).cast("long").alias("cliques")
    )
    return C.side_by_side(cliques, T.total_triangles(fonl))


def top_triangle_accounts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` accounts in the most triangles: ``rank, vertex, triangles, handle``.

    A top-k report: Spark keeps ``top`` rows per partition and merges them, so
    no more than that many rows move; the handles are looked up afterwards
    for those rows only.
    """
    counts = T.vertex_triangle_counts(simple_fonl(read_follow_arcs(spark, data_dir)))
    best = counts.orderBy(F.col("triangles").desc(), F.col("vertex").asc()).limit(top)
    accounts = read_table(spark, data_dir, "accounts").select(F.col("account_id").alias("vertex"), F.trim("handle").alias("handle"))
    order = Window.orderBy(F.col("triangles").desc(), F.col("vertex").asc())
    return best.join(accounts, "vertex", "left").select(
        F.row_number().over(order).cast("int").alias("rank"), "vertex", "triangles", "handle"
    )


def top_clustered_accounts(spark: SparkSession, data_dir: str, min_degree: int = 50, top: int = 100) -> DataFrame:
    """Accounts with at least ``min_degree`` neighbors and the most tightly knit
    neighborhoods: ``rank, vertex, degree, lcc`` (a top-k report)."""
    local = local_clustering_of(read_follow_arcs(spark, data_dir)).where(F.col("degree") >= min_degree)
    keys = (F.col("lcc").desc(), F.col("degree").desc(), F.col("vertex").asc())
    best = local.orderBy(*keys).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*keys)).cast("int").alias("rank"), "vertex", "degree", "lcc")


def rich_club_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density among accounts of degree above ``k``, for each degree ``k`` that
    occurs: ``k, members, edges, coefficient`` where ``N_k >= 2``.

    Each edge is counted once at the smaller degree of its ends; suffix sums
    over the distinct degree values (a table of at most a few thousand rows
    even for huge graphs) give ``N_k`` and ``E_k``.
    """
    arcs = read_follow_arcs(spark, data_dir)
    edges = G.undirected_edges(arcs)
    deg = G.simple_degrees(edges)
    per_degree = deg.groupBy(F.col("degree").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    e = edges.join(deg.select(F.col("vertex").alias("u"), F.col("degree").alias("ku")), "u").join(
        deg.select(F.col("vertex").alias("v"), F.col("degree").alias("kv")), "v"
    )
    per_min = e.groupBy(F.least("ku", "kv").alias("k")).agg(F.count(F.lit(1)).alias("e"))
    levels = per_degree.join(per_min, "k", "full_outer").select(
        "k", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("e", F.lit(0)).alias("e"), F.col("n").isNotNull().alias("occurs")
    )
    above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    s = levels.select(
        "k",
        "occurs",
        F.coalesce(F.sum("n").over(above), F.lit(0)).cast("long").alias("members"),
        F.coalesce(F.sum("e").over(above), F.lit(0)).cast("long").alias("edges"),
    )
    nk = F.col("members").cast("double")
    return s.where(F.col("occurs") & (F.col("members") >= 2)).select(
        "k", "members", "edges", (2.0 * F.col("edges") / (nk * (nk - 1.0))).alias("coefficient")
    )


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the degrees at the two ends of every edge, both
    orientations: ``edges, assortativity`` (null when the degrees do not vary)."""
    edges = G.undirected_edges(read_follow_arcs(spark, data_dir))
    deg = G.simple_degrees(edges)
    e = edges.join(deg.select(F.col("vertex").alias("u"), F.col("degree").alias("ku")), "u").join(
        deg.select(F.col("vertex").alias("v"), F.col("degree").alias("kv")), "v"
    )
    ends = e.select(F.inline(F.array(F.struct(F.col("ku").alias("x"), F.col("kv").alias("y")), F.struct(F.col("kv").alias("x"), F.col("ku").alias("y")))))
    # Both ends have the same degrees, so one variance stands for both.
    x, y = F.col("x").cast("double"), F.col("y").cast("double")
    return ends.agg((F.count(F.lit(1)) / 2).cast("long").alias("edges"), F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("assortativity"))


def current_members(group_members: DataFrame) -> DataFrame:
    """Distinct ``group_id, account_id`` of current members (``left_at`` null)."""
    return group_members.where(F.col("left_at").isNull()).select("group_id", "account_id").distinct()


def cohesion(membership: DataFrame, arcs: DataFrame) -> DataFrame:
    """How tightly the members of each group are tied among themselves:
    ``group_id, members, edges, triangles, density, transitivity`` for a
    membership table ``group_id, account_id`` (distinct rows) and follow arcs.

    Ties inside a group are found by joining each member's ties to the
    membership twice (no pairs of members are generated).  These ties are a
    graph of their own, with one vertex per group and member, whose degrees and
    triangles are counted for all groups at once; other ties open no wedges.
    """
    m = membership.select("group_id", "account_id")
    edges = G.undirected_edges(arcs)
    mu = m.select("group_id", F.col("account_id").alias("u"))
    mv = m.select("group_id", F.col("account_id").alias("v"))
    inner = edges.join(mu, "u").join(mv, ["group_id", "v"], "left_semi")
    inside = inner.select(
        F.struct("group_id", F.col("u").alias("id")).alias("src"),
        F.struct("group_id", F.col("v").alias("id")).alias("dst"),
    )
    fonl, degrees = G.fonl_parts(inside, drop_self_loops=True)
    k = F.col("degree").cast("long")
    ties = degrees.groupBy(F.col("vertex.group_id").alias("group_id")).agg(
        F.expr("sum(degree) div 2").alias("edges"), F.sum(F.shiftright(k * (k - 1), 1)).alias("wedges")
    )
    t_count = T.close_triangles(fonl).groupBy(F.col("a.group_id").alias("group_id")).agg(F.count(F.lit(1)).alias("triangles"))
    members = m.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    out = members.join(ties, "group_id", "left").join(t_count, "group_id", "left")
    n = F.col("members").cast("double")
    edges_c = F.coalesce("edges", F.lit(0).cast("long"))
    tri_c = F.coalesce("triangles", F.lit(0).cast("long"))
    return out.select(
        "group_id",
        "members",
        edges_c.alias("edges"),
        tri_c.alias("triangles"),
        safe_ratio(edges_c, n * (n - 1.0) / 2.0).alias("density"),
        safe_ratio(3 * tri_c, F.coalesce("wedges", F.lit(0))).alias("transitivity"),
    )


def group_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly each group's current members follow each other:
    ``group_id, members, edges, triangles, density, transitivity``."""
    m = current_members(read_table(spark, data_dir, "group_members"))
    return cohesion(m, read_follow_arcs(spark, data_dir))


def directed_arc_flags(arcs: DataFrame) -> DataFrame:
    """Undirected ties ``u < v`` with the arcs present: ``u, v, fwd`` (u -> v) and ``bwd`` (v -> u)."""
    a = arcs.where(F.col("src") != F.col("dst"))
    return a.groupBy(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(
        F.max((F.col("src") < F.col("dst")).cast("int")).cast("boolean").alias("fwd"),
        F.max((F.col("src") > F.col("dst")).cast("int")).cast("boolean").alias("bwd"),
    )


def directed_triangle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cyclic and transitive directed patterns over all triangles:
    ``triangles, cycles, transitive``."""
    arcs = read_follow_arcs(spark, data_dir)
    flags = directed_arc_flags(arcs)
    tri = T.close_triangles(simple_fonl(arcs)).select(
        F.array_sort(F.array("a", "b", "c")).alias("t")
    ).select(F.col("t")[0].alias("x"), F.col("t")[1].alias("y"), F.col("t")[2].alias("z"))

    def with_flags(df, p, q, name):
        f = flags.select(F.col("u").alias(p), F.col("v").alias(q), F.col("fwd").alias(f"{name}_f"), F.col("bwd").alias(f"{name}_b"))
        return df.join(f, [p, q])

    t = with_flags(with_flags(with_flags(tri, "x", "y", "xy"), "x", "z", "xz"), "y", "z", "yz")
    arc = {
        ("x", "y"): F.col("xy_f"), ("y", "x"): F.col("xy_b"),
        ("x", "z"): F.col("xz_f"), ("z", "x"): F.col("xz_b"),
        ("y", "z"): F.col("yz_f"), ("z", "y"): F.col("yz_b"),
    }

    def ind(c):
        return c.cast("long")

    cycles = ind(arc[("x", "y")] & arc[("y", "z")] & arc[("z", "x")]) + ind(arc[("x", "z")] & arc[("z", "y")] & arc[("y", "x")])
    trans = None
    for p, q, r in [("x", "y", "z"), ("x", "z", "y"), ("y", "x", "z"), ("y", "z", "x"), ("z", "x", "y"), ("z", "y", "x")]:
        term = ind(arc[(p, q)] & arc[(q, r)] & arc[(p, r)])
        trans = term if trans is None else trans + term
    return t.agg(
        F.count(F.lit(1)).alias("triangles"),
        F.coalesce(F.sum(cycles), F.lit(0)).cast("long").alias("cycles"),
        F.coalesce(F.sum(trans), F.lit(0)).cast("long").alias("transitive"),
    )


def timed_edges(follows: DataFrame) -> DataFrame:
    """Ties between different ids with a known follow time, formed at the
    earliest such time in either direction: ``u, v, formed``."""
    f = follows.where(
        F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull() & F.col("followed_at").isNotNull()
        & (F.col("follower_id") != F.col("followee_id"))
    )
    return f.groupBy(
        F.least("follower_id", "followee_id").alias("u"), F.greatest("follower_id", "followee_id").alias("v")
    ).agg(F.min("followed_at").alias("formed"))


def timed_triangles(edges: DataFrame) -> DataFrame:
    """Triangles of timed ties with the formation time of each side:
    ``a, b, c, t_ab, t_ac, t_bc`` (corners in ascending id order)."""
    arcs = edges.select(F.col("u").alias("src"), F.col("v").alias("dst"))
    tri = T.close_triangles(simple_fonl(arcs)).select(F.array_sort(F.array("a", "b", "c")).alias("t")).select(
        F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c")
    )

    def side(p, q):
        return edges.select(F.col("u").alias(p), F.col("v").alias(q), F.col("formed").alias(f"t_{p}{q}"))

    return tri.join(side("a", "b"), ["a", "b"]).join(side("a", "c"), ["a", "c"]).join(side("b", "c"), ["b", "c"])


def new_triangles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles completed per UTC month (when their last tie forms): ``month, triangles``."""
    t = timed_triangles(timed_edges(read_table(spark, data_dir, "follows")))
    done = F.greatest("t_ab", "t_ac", "t_bc")
    return t.groupBy(timestamp_month(done).alias("month")).agg(F.count(F.lit(1)).alias("triangles"))


def triadic_closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: ties formed, ties that closed a triangle when they
    formed, and their share: ``month, new_ties, closing_ties, rate``.

    A tie closes a triangle when the other two ties of some triangle formed
    strictly earlier, i.e. it is the strictly latest tie of that triangle.
    """
    edges = timed_edges(read_table(spark, data_dir, "follows"))
    t = timed_triangles(edges)
    ab, ac, bc = F.col("t_ab"), F.col("t_ac"), F.col("t_bc")
    closer = (
        F.when((ab > ac) & (ab > bc), F.struct(F.col("a").alias("u"), F.col("b").alias("v")))
        .when((ac > ab) & (ac > bc), F.struct(F.col("a").alias("u"), F.col("c").alias("v")))
        .when((bc > ab) & (bc > ac), F.struct(F.col("b").alias("u"), F.col("c").alias("v")))
    )
    closing = t.select(closer.alias("e")).where(F.col("e").isNotNull()).select("e.u", "e.v").distinct()
    flagged = edges.join(closing.withColumn("closes", F.lit(1)), ["u", "v"], "left")
    return (
        flagged.groupBy(timestamp_month(F.col("formed")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_ties"), F.count(F.col("closes")).alias("closing_ties"))
        .withColumn("rate", F.col("closing_ties") / F.col("new_ties"))
    )


def monthly_transitivity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative graph at the end of every month from the first to the last
    follow: ``month, edges, triangles, wedges, transitivity``.

    Nothing is recomputed per month.  A triangle exists from the month its
    last tie forms; a vertex that has ``K`` ties after a month holds
    ``C(K, 2)`` wedges, so the monthly wedge gain per vertex is computed from
    its per-month tie counts (at most one row per vertex and month) and the
    gains are summed over months.
    """
    follows = read_table(spark, data_dir, "follows")
    known = follows.where(
        F.col("follower_id").isNotNull() & F.col("followee_id").isNotNull() & F.col("followed_at").isNotNull()
    )
    span = known.agg(
        timestamp_month(F.min("followed_at")).alias("lo"), timestamp_month(F.max("followed_at")).alias("hi")
    )
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    edges = timed_edges(follows)
    e_month = edges.groupBy(timestamp_month(F.col("formed")).alias("month")).agg(F.count(F.lit(1)).alias("e"))
    per_vertex = (
        edges.select(F.inline(F.array(F.struct(F.col("u").alias("x"), "formed"), F.struct(F.col("v").alias("x"), "formed"))))
        .groupBy("x", timestamp_month(F.col("formed")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    running = Window.partitionBy("x").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    k_after = F.sum("n").over(running)
    gains = per_vertex.select(
        "month", F.shiftright(k_after * (k_after - 1) - (k_after - F.col("n")) * (k_after - F.col("n") - 1), 1).alias("w")
    ).groupBy("month").agg(F.sum("w").alias("w"))
    t = timed_triangles(edges)
    t_month = t.groupBy(timestamp_month(F.greatest("t_ab", "t_ac", "t_bc")).alias("month")).agg(F.count(F.lit(1)).alias("t"))
    per_month = months.join(e_month, "month", "left").join(gains, "month", "left").join(t_month, "month", "left")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    edges_c = F.coalesce(F.sum(F.coalesce("e", F.lit(0))).over(upto), F.lit(0)).cast("long")
    tri_c = F.coalesce(F.sum(F.coalesce("t", F.lit(0))).over(upto), F.lit(0)).cast("long")
    wed_c = F.coalesce(F.sum(F.coalesce("w", F.lit(0))).over(upto), F.lit(0)).cast("long")
    out = per_month.select("month", edges_c.alias("edges"), tri_c.alias("triangles"), wed_c.alias("wedges"))
    return out.withColumn("transitivity", safe_ratio(3 * F.col("triangles"), F.col("wedges")))


# --- The same results in plain SQL over the tables (DuckDB dialect). ---

_G = graph_ctes(FOLLOW_ARCS_SQL)
_LOCAL = local_clustering_sql(FOLLOW_ARCS_SQL)

TRANSITIVITY_SQL = f"""
WITH {_G},
t AS (SELECT count(*) AS t FROM tri),
w AS (SELECT CAST(coalesce(sum(k * (k - 1) // 2), 0) AS BIGINT) AS w FROM k)
SELECT CAST(t AS BIGINT) AS triangles, w AS wedges,
       CASE WHEN w = 0 THEN 0.0 ELSE 3.0 * t / w END AS transitivity
FROM t, w
"""

AVERAGE_LOCAL_CLUSTERING_SQL = f"""
WITH l AS ({_LOCAL})
SELECT count(*) AS vertices, coalesce(avg(lcc), 0.0) AS mean_lcc,
       count(*) FILTER (WHERE degree >= 2) AS eligible,
       avg(lcc) FILTER (WHERE degree >= 2) AS mean_lcc_eligible
FROM l
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {_G},
ids AS (SELECT DISTINCT s AS v FROM arcs)
SELECT CAST(coalesce(k.k, 0) AS BIGINT) AS degree, count(*) AS accounts
FROM ids LEFT JOIN k ON k.v = ids.v GROUP BY 1
"""

CLUSTERING_BY_DEGREE_SQL = f"""
WITH l AS ({_LOCAL})
SELECT CAST(floor(log2(degree)) AS INTEGER) AS bucket,
       CAST(pow(2, floor(log2(degree))) AS BIGINT) AS min_degree,
       count(*) AS accounts, avg(lcc) AS mean_lcc, CAST(sum(triangles) AS BIGINT) AS triangles
FROM l WHERE degree >= 1 GROUP BY 1, 2
"""

CLUSTERING_BY_COUNTRY_SQL = f"""
WITH l AS ({_LOCAL})
SELECT CASE WHEN upper(trim(a.country)) IS NULL OR upper(trim(a.country)) = '' THEN 'UNKNOWN'
            ELSE upper(trim(a.country)) END AS country,
       count(*) AS accounts, avg(lcc) AS mean_lcc, CAST(sum(triangles) AS BIGINT) AS triangles
FROM l JOIN accounts a ON a.account_id = l.vertex GROUP BY 1
"""

CLUSTERING_BY_CONTINENT_SQL = f"""
WITH l AS ({_LOCAL})
SELECT coalesce(c.continent, 'UNKNOWN') AS continent,
       count(*) AS accounts, avg(lcc) AS mean_lcc, CAST(sum(triangles) AS BIGINT) AS triangles
FROM l JOIN accounts a ON a.account_id = l.vertex
LEFT JOIN countries c ON c.country_code = upper(trim(a.country))
GROUP BY 1
"""

_PAIRS = """
p AS (
  SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
r AS (SELECT p.s, p.d, EXISTS (SELECT 1 FROM p q WHERE q.s = p.d AND q.d = p.s) AS mutual FROM p)
"""

ACCOUNT_RECIPROCITY_SQL = f"""
WITH {_PAIRS}
SELECT s AS account_id, count(*) AS following, count(*) FILTER (WHERE mutual) AS mutual,
       count(*) FILTER (WHERE mutual) / count(*) AS reciprocity
FROM r GROUP BY s
"""

GLOBAL_RECIPROCITY_SQL = f"""
WITH {_PAIRS}
SELECT count(*) AS arcs, count(*) FILTER (WHERE mutual) AS mutual_arcs,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE mutual) / count(*) END AS reciprocity
FROM r
"""

MUTUAL_FOLLOW_CLUSTERING_SQL = local_clustering_sql(
    f"WITH {_PAIRS} SELECT s, d FROM r WHERE mutual"
)

ACTIVE_GRAPH_CLUSTERING_SQL = local_clustering_sql(
    "SELECT follower_id AS s, followee_id AS d FROM follows "
    "WHERE follower_id IN (SELECT account_id FROM accounts WHERE lower(trim(status)) = 'active') "
    "AND followee_id IN (SELECT account_id FROM accounts WHERE lower(trim(status)) = 'active')"
)

MESSAGE_GRAPH_CLUSTERING_SQL = local_clustering_sql(
    "SELECT sender_id AS s, r AS d FROM (SELECT sender_id, unnest(recipient_ids) AS r FROM messages) "
    "WHERE r IS NOT NULL AND r <> sender_id"
)

CLUSTERING_AS_OF_SQL = local_clustering_sql(
    FOLLOW_ARCS_SQL + " AND followed_at IS NOT NULL AND followed_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'"
)

CLUSTERING_CHANGE_SQL = f"""
WITH b AS ({local_clustering_sql(FOLLOW_ARCS_SQL + " AND followed_at IS NOT NULL AND followed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'")}),
a AS ({local_clustering_sql(FOLLOW_ARCS_SQL + " AND followed_at IS NOT NULL AND followed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")})
SELECT coalesce(b.vertex, a.vertex) AS vertex, b.degree AS degree_before, b.lcc AS lcc_before,
       a.degree AS degree_after, a.lcc AS lcc_after, a.lcc - b.lcc AS delta
FROM b FULL OUTER JOIN a ON a.vertex = b.vertex
"""

EDGE_TRIANGLE_SUPPORT_SQL = f"""
WITH {_G},
sides AS (
  SELECT least(a, b) AS u, greatest(a, b) AS v FROM tri
  UNION ALL SELECT least(a, c), greatest(a, c) FROM tri
  UNION ALL SELECT least(b, c), greatest(b, c) FROM tri
),
s AS (SELECT u, v, count(*) AS n FROM sides GROUP BY u, v)
SELECT edges.u, edges.v, CAST(coalesce(s.n, 0) AS BIGINT) AS support
FROM edges LEFT JOIN s ON s.u = edges.u AND s.v = edges.v
"""

EDGE_CLUSTERING_SQL = f"""
WITH es AS ({EDGE_TRIANGLE_SUPPORT_SQL.replace("WITH ", "WITH ", 1)}),
{_G.strip()}
SELECT es.u, es.v, es.support,
       CASE WHEN least(ku.k, kv.k) > 1 THEN es.support / (least(ku.k, kv.k) - 1.0) END AS coefficient
FROM es JOIN k ku ON ku.v = es.u JOIN k kv ON kv.v = es.v
"""

ACCOUNT_BROKERAGE_SQL = f"""
WITH {_G},
ends AS (SELECT u AS i, v AS j FROM edges UNION ALL SELECT v, u FROM edges),
through AS (
  SELECT ij.i, ij.j, sum(1.0 / CAST(k.k AS DOUBLE)) AS w
  FROM ends ij JOIN ends iq ON iq.i = ij.i JOIN ends jq ON jq.i = ij.j AND jq.j = iq.j JOIN k ON k.v = iq.j
  GROUP BY ij.i, ij.j
)
SELECT i AS vertex, CAST(count(*) AS BIGINT) AS degree,
       sum(pow((1 + coalesce(w, 0)) / CAST(k.k AS DOUBLE), 2)) AS constraint_score
FROM ends LEFT JOIN through USING (i, j) JOIN k ON k.v = i
GROUP BY i
"""

FOUR_CLIQUE_COUNT_SQL = f"""
WITH {_G},
c4 AS (
  SELECT count(*) AS n FROM tri
  JOIN h ha ON ha.v = tri.a JOIN h hb ON hb.v = tri.b AND hb.w = ha.w
  JOIN h hc ON hc.v = tri.c AND hc.w = ha.w
)
SELECT CAST((SELECT n FROM c4) AS BIGINT) AS cliques, CAST((SELECT count(*) FROM tri) AS BIGINT) AS triangles
"""

TOP_TRIANGLE_ACCOUNTS_SQL = f"""
WITH {_G},
best AS (SELECT v AS vertex, t AS triangles FROM counts ORDER BY t DESC, v ASC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY triangles DESC, vertex ASC) AS INTEGER) AS rank,
       vertex, CAST(triangles AS BIGINT) AS triangles, trim(a.handle) AS handle
FROM best LEFT JOIN accounts a ON a.account_id = best.vertex
"""

TOP_CLUSTERED_ACCOUNTS_SQL = f"""
WITH l AS ({_LOCAL}),
best AS (SELECT * FROM l WHERE degree >= 50 ORDER BY lcc DESC, degree DESC, vertex ASC LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY lcc DESC, degree DESC, vertex ASC) AS INTEGER) AS rank, vertex, degree, lcc
FROM best
"""

RICH_CLUB_COEFFICIENT_SQL = f"""
WITH {_G},
levels AS (SELECT DISTINCT k AS lvl FROM k),
n AS (SELECT lvl, (SELECT count(*) FROM k WHERE k.k > lvl) AS members FROM levels),
e AS (
  SELECT lvl, (SELECT count(*) FROM edges JOIN k ku ON ku.v = edges.u JOIN k kv ON kv.v = edges.v
               WHERE ku.k > lvl AND kv.k > lvl) AS edges
  FROM levels
)
SELECT CAST(n.lvl AS BIGINT) AS k, CAST(members AS BIGINT) AS members, CAST(edges AS BIGINT) AS edges,
       2.0 * edges / (CAST(members AS DOUBLE) * (members - 1)) AS coefficient
FROM n JOIN e ON e.lvl = n.lvl WHERE members >= 2
"""

DEGREE_ASSORTATIVITY_SQL = f"""
WITH {_G},
ends AS (
  SELECT ku.k AS x, kv.k AS y FROM edges JOIN k ku ON ku.v = edges.u JOIN k kv ON kv.v = edges.v
  UNION ALL
  SELECT kv.k, ku.k FROM edges JOIN k ku ON ku.v = edges.u JOIN k kv ON kv.v = edges.v
)
SELECT CAST(count(*) / 2 AS BIGINT) AS edges,
       CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS assortativity
FROM ends
"""

GROUP_COHESION_SQL = f"""
WITH {_G},
m AS (SELECT DISTINCT group_id, account_id FROM group_members WHERE left_at IS NULL),
ge AS (
  SELECT m1.group_id, edges.u, edges.v FROM edges
  JOIN m m1 ON m1.account_id = edges.u JOIN m m2 ON m2.account_id = edges.v AND m2.group_id = m1.group_id
),
gk AS (
  SELECT group_id, x, count(*) AS kk FROM (SELECT group_id, u AS x FROM ge UNION ALL SELECT group_id, v FROM ge) GROUP BY 1, 2
),
gt AS (
  SELECT m1.group_id, count(*) AS t FROM tri
  JOIN m m1 ON m1.account_id = tri.a
  JOIN m m2 ON m2.account_id = tri.b AND m2.group_id = m1.group_id
  JOIN m m3 ON m3.account_id = tri.c AND m3.group_id = m1.group_id
  GROUP BY 1
),
mem AS (SELECT group_id, count(*) AS members FROM m GROUP BY 1),
ec AS (SELECT group_id, count(*) AS e FROM ge GROUP BY 1),
wc AS (SELECT group_id, sum(kk * (kk - 1) // 2) AS w FROM gk GROUP BY 1)
SELECT mem.group_id, mem.members, CAST(coalesce(ec.e, 0) AS BIGINT) AS edges, CAST(coalesce(gt.t, 0) AS BIGINT) AS triangles,
       CASE WHEN members < 2 THEN 0.0 ELSE coalesce(ec.e, 0) / (members * (members - 1) / 2.0) END AS density,
       CASE WHEN coalesce(wc.w, 0) = 0 THEN 0.0 ELSE 3.0 * coalesce(gt.t, 0) / wc.w END AS transitivity
FROM mem LEFT JOIN ec USING (group_id) LEFT JOIN gt USING (group_id) LEFT JOIN wc USING (group_id)
"""

DIRECTED_TRIANGLE_TYPES_SQL = f"""
WITH {_G},
p AS (
  SELECT DISTINCT follower_id AS s, followee_id AS d FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND follower_id <> followee_id
),
t AS (SELECT list_sort([a, b, c]) AS l FROM tri),
x AS (SELECT l[1] AS x, l[2] AS y, l[3] AS z FROM t),
f AS (
  SELECT x.*,
    EXISTS (SELECT 1 FROM p WHERE s = x AND d = y) AS xy, EXISTS (SELECT 1 FROM p WHERE s = y AND d = x) AS yx,
    EXISTS (SELECT 1 FROM p WHERE s = x AND d = z) AS xz, EXISTS (SELECT 1 FROM p WHERE s = z AND d = x) AS zx,
    EXISTS (SELECT 1 FROM p WHERE s = y AND d = z) AS yz, EXISTS (SELECT 1 FROM p WHERE s = z AND d = y) AS zy
  FROM x
)
SELECT count(*) AS triangles,
  CAST(coalesce(sum(CAST(xy AND yz AND zx AS INT) + CAST(xz AND zy AND yx AS INT)), 0) AS BIGINT) AS cycles,
  CAST(coalesce(sum(CAST(xy AND yz AND xz AS INT) + CAST(xz AND zy AND xy AS INT) + CAST(yx AND xz AND yz AS INT)
    + CAST(yz AND zx AND yx AS INT) + CAST(zx AND xy AND zy AS INT) + CAST(zy AND yx AND zx AS INT)), 0) AS BIGINT) AS transitive
FROM f
"""

_TIMED = """
te AS (
  SELECT least(follower_id, followee_id) AS u, greatest(follower_id, followee_id) AS v, min(followed_at) AS formed
  FROM follows
  WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND followed_at IS NOT NULL AND follower_id <> followee_id
  GROUP BY 1, 2
)
"""

_TIMED_TRI = f"""
{_TIMED.strip()},
{graph_ctes("SELECT u AS s, v AS d FROM te").strip()},
tt AS (
  SELECT l[1] AS a, l[2] AS b, l[3] AS c FROM (SELECT list_sort([a, b, c]) AS l FROM tri)
),
ttt AS (
  SELECT tt.*, e1.formed AS t_ab, e2.formed AS t_ac, e3.formed AS t_bc FROM tt
  JOIN te e1 ON e1.u = tt.a AND e1.v = tt.b
  JOIN te e2 ON e2.u = tt.a AND e2.v = tt.c
  JOIN te e3 ON e3.u = tt.b AND e3.v = tt.c
)
"""

NEW_TRIANGLES_PER_MONTH_SQL = f"""
WITH {_TIMED_TRI}
SELECT CAST(date_trunc('month', greatest(t_ab, t_ac, t_bc)) AS DATE) AS month, count(*) AS triangles
FROM ttt GROUP BY 1
"""

TRIADIC_CLOSURE_RATE_SQL = f"""
WITH {_TIMED_TRI},
closers AS (
  SELECT DISTINCT
    CASE WHEN t_ab > t_ac AND t_ab > t_bc THEN a WHEN t_ac > t_ab AND t_ac > t_bc THEN a ELSE b END AS u,
    CASE WHEN t_ab > t_ac AND t_ab > t_bc THEN b ELSE c END AS v
  FROM ttt
  WHERE (t_ab > t_ac AND t_ab > t_bc) OR (t_ac > t_ab AND t_ac > t_bc) OR (t_bc > t_ab AND t_bc > t_ac)
)
SELECT CAST(date_trunc('month', te.formed) AS DATE) AS month, count(*) AS new_ties,
       count(closers.u) AS closing_ties, count(closers.u) / count(*) AS rate
FROM te LEFT JOIN closers ON closers.u = te.u AND closers.v = te.v
GROUP BY 1
"""

MONTHLY_TRANSITIVITY_TREND_SQL = f"""
WITH {_TIMED_TRI},
span AS (
  SELECT CAST(date_trunc('month', min(followed_at)) AS DATE) AS lo, CAST(date_trunc('month', max(followed_at)) AS DATE) AS hi
  FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL AND followed_at IS NOT NULL
),
months AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
ends AS (SELECT u AS x, formed FROM te UNION ALL SELECT v, formed FROM te),
per AS (
  SELECT m.month,
    (SELECT count(*) FROM te WHERE te.formed < m.month + INTERVAL 1 MONTH) AS edges,
    (SELECT count(*) FROM ttt WHERE greatest(t_ab, t_ac, t_bc) < m.month + INTERVAL 1 MONTH) AS triangles,
    CAST(coalesce((SELECT sum(n * (n - 1) // 2) FROM (SELECT x, count(*) AS n FROM ends WHERE formed < m.month + INTERVAL 1 MONTH GROUP BY x)), 0) AS BIGINT) AS wedges
  FROM months m
)
SELECT month, edges, triangles, wedges, CASE WHEN wedges = 0 THEN 0.0 ELSE 3.0 * triangles / wedges END AS transitivity
FROM per
"""

CLUSTERING_BY_ORIGIN_SQL = f"""
WITH {graph_ctes(
    "SELECT origin || '|' || CAST(follower_id AS VARCHAR) AS s, origin || '|' || CAST(followee_id AS VARCHAR) AS d "
    "FROM follows WHERE follower_id IS NOT NULL AND followee_id IS NOT NULL"
)},
kk AS (
  SELECT split_part(v, '|', 1) AS origin, count(*) AS vertices, CAST(coalesce(sum(k.k), 0) // 2 AS BIGINT) AS edges,
         coalesce(sum(k.k * (k.k - 1) // 2), 0) AS wedges
  FROM deg LEFT JOIN k USING (v) GROUP BY 1
),
t AS (SELECT split_part(a, '|', 1) AS origin, count(*) AS t FROM tri GROUP BY 1)
SELECT kk.origin, vertices, edges, CAST(coalesce(t.t, 0) AS BIGINT) AS triangles,
       CASE WHEN wedges = 0 THEN 0.0 ELSE 3.0 * coalesce(t.t, 0) / wedges END AS transitivity
FROM kk LEFT JOIN t USING (origin)
"""
