"""Graph operators on edge DataFrames.

The co-actor graph is an undirected edge list ``src < dst`` of person ids. All
algorithms are joins and aggregates over edge and vertex DataFrames; iterative
ones cut their lineage each round with a reliable ``checkpoint()`` into the
session's checkpoint folder, so a lost executor costs one round, not the job.

Skew: one person can be adjacent to most of the graph. Nothing here groups a
vertex's whole neighbourhood into one row or enumerates all pairs of a vertex's
neighbours. Counting triangles numbers the vertices by degree and lists for each
only its neighbours of higher number: next to none for a hub, and at most about
sqrt(2|E|) for any vertex.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.operators.ranking import top_k_per_group
from cinescope.session import checkpoint_root, scratch_location


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, which ends its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


# How many pairs of vertices one part of a job may bring together before the next part starts.
PAIRS_AT_ONCE = 200_000_000
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _in_parts(build: Callable[[Callable[[str], Column]], DataFrame], pairs: int, folder: str) -> DataFrame:
    """Rows of ``build`` for every part of the input, of which each brings together about ``PAIRS_AT_ONCE`` of ``pairs``.

    ``build`` gets a function that makes the part's filter on a column. Spark drops a part's shuffle
    files once its rows are stored, so the disk holds those of one part, however many pairs there are.
    """
    parts = -(-pairs // PAIRS_AT_ONCE) or 1
    spark = SparkSession.active()
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        for part in range(parts):
            build(lambda name: F.pmod(F.xxhash64(name), F.lit(parts)) == part).write.mode("append").parquet(folder)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.parquet(folder)


def pairs_within(groups: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """``(group, a, b)`` for every two different members of a group, ``a < b``.

    Input rows must be distinct ``(group, member)``. Groups are titles with
    bounded casts, so this is the edge list itself rather than a blow-up.
    """
    left = groups.select(F.col(group_col), F.col(member_col).alias("a"))
    right = groups.select(F.col(group_col), F.col(member_col).alias("b"))
    return left.join(right, group_col).filter(F.col("a") < F.col("b"))


def undirected_edges(memberships: DataFrame, group_col: str = "tconst",
                     member_col: str = "nconst") -> DataFrame:
    """Distinct undirected edges ``src < dst`` between members sharing a group."""
    pairs = pairs_within(memberships, group_col, member_col)
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed rows ``src -> dst``."""
    return edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def degrees(edges: DataFrame) -> DataFrame:
    """``vertex, degree`` over an undirected edge list."""
    return both_directions(edges).groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("degree"))


def index_vertices(edges: DataFrame, ordered: bool = False, by_degree: bool = False) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode vertex ids as longs: ``(edges as src < dst longs, vertex -> id)``.

    Long keys keep aggregates hash-based, comparisons cheap and shuffles small.
    With ``ordered`` the codes follow the order of the original ids: they are
    taken right after a global sort, whose range partitions are in order, so
    ``monotonically_increasing_id`` grows with the id (gaps allowed). With
    ``by_degree`` they follow the number of neighbours first, so ``src`` is
    the end of an edge that has fewer. Callers map results back through the
    returned index, which is stored so the codes stay fixed if a stage is
    recomputed.
    """
    folder = scratch_location(edges.sparkSession, "vertex-codes")
    # Stored first: finding the edges may cost much more than reading them again.
    edges = _stored(edges.select("src", "dst"), folder, "edges")
    if by_degree:
        vertices = degrees(edges).orderBy("degree", "vertex").select("vertex")
    else:
        vertices = edges.select(F.col("src").alias("vertex")).union(edges.select(F.col("dst").alias("vertex"))) \
            .distinct()
        if ordered:
            vertices = vertices.orderBy("vertex")
    index = _stored(vertices.withColumn("id", F.monotonically_increasing_id()), folder, "index")
    coded = (edges.join(index.select(F.col("vertex").alias("src"), F.col("id").alias("s")), "src")
             .join(index.select(F.col("vertex").alias("dst"), F.col("id").alias("d")), "dst")
             .select(F.least("s", "d").alias("src"), F.greatest("s", "d").alias("dst")))
    return _stored(coded, folder, "coded"), index


def _decode(df: DataFrame, index: DataFrame, column: str) -> DataFrame:
    """Replace a long id column by the original vertex id."""
    return df.join(index.select(F.col("id").alias(column), F.col("vertex").alias(f"_{column}")), column) \
        .drop(column).withColumnRenamed(f"_{column}", column)


def connected_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` (smallest id in the component) for vertices with an edge.

    Contraction runs on long vertex codes; the component's smallest original
    id is then one ``min`` per component.
    """
    coded, index = index_vertices(edges)
    named = _decode(star_components(coded), index, "vertex").checkpoint()
    smallest = named.groupBy("component").agg(F.min("vertex").alias("name")).checkpoint()
    return named.join(smallest, "component").select("vertex", F.col("name").alias("component"))


def star_components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` (smallest code) by alternating large-star and small-star contraction.

    ``edges`` holds long codes ``src, dst``. Each round is two aggregations and
    joins, the edge set only shrinks, and the graph becomes one star per
    component around its smallest vertex in O(log^2 n) rounds. Rounds go on
    until nothing changes. Star centres are hot keys; the minima are
    checkpointed before they are joined, so both join sides are plain shuffles
    that adaptive execution can split.
    """
    checkpoint_root(edges.sparkSession)
    # Edges are kept as (u, v) with u > v throughout.
    current = edges.filter(F.col("src") != F.col("dst")) \
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")) \
        .distinct().checkpoint()
    current_size = current.count()
    while current_size:
        directed = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: every larger neighbour of u attaches to the smallest of u's closed neighbourhood.
        smallest = directed.groupBy("u").agg(F.min("v").alias("m")) \
            .select("u", F.least("u", "m").alias("m")).checkpoint()
        # Repeats here are harmless: the small star takes minima and de-duplicates its output.
        lower = (directed.filter(F.col("v") > F.col("u")).join(smallest, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))).checkpoint()
        # Small star: u and its smaller neighbours attach to the smallest of them.
        smallest = lower.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
        small = (lower.join(smallest, "u").select(F.col("v").alias("u"), "m")
                 .unionByName(smallest.select("u", "m"))
                 .filter(F.col("u") != F.col("m"))
                 .select(F.greatest("u", "m").alias("u"), F.least("u", "m").alias("v")).distinct()).checkpoint()
        small_size = small.count()
        # Both are sets: equal sizes and no edge of one missing from the other means no change.
        if small_size == current_size and small.join(current, ["u", "v"], "left_anti").isEmpty():
            break
        current, current_size = small, small_size
    # Now every edge joins a vertex to its component's smallest vertex.
    members = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return members.unionByName(roots).distinct()


def bfs_distances(edges: DataFrame, source: str) -> DataFrame:
    """``vertex, distance`` for vertices reachable from ``source`` (distance 0 included).

    Returns an empty frame when ``source`` has no edge. Each round expands the
    frontier by one join and keeps only vertices not yet reached.
    """
    coded, index = index_vertices(edges)
    start = index.filter(F.col("vertex") == source).select(F.col("id").alias("vertex"))
    return _decode(_bfs(coded, start), index, "vertex").select("vertex", "distance")


def _bfs(edges: DataFrame, start: DataFrame) -> DataFrame:
    directed = both_directions(edges).checkpoint()
    frontier = start
    reached = frontier.withColumn("distance", F.lit(0))
    if frontier.isEmpty():
        return reached
    for level in count(1):
        step = (frontier.join(directed, frontier["vertex"] == directed["src"])
                .select(F.col("dst").alias("vertex")).distinct()
                .join(reached.select("vertex"), "vertex", "left_anti"))
        step = step.checkpoint()
        if step.isEmpty():
            return reached
        reached = reached.unionByName(step.withColumn("distance", F.lit(level))).checkpoint()
        frontier = step


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             partitions: int | None = None) -> DataFrame:
    """``vertex, rank`` on an undirected graph without isolated vertices.

    Solves rank(v) = (1 - d)/N + d * sum over neighbours u of rank(u)/deg(u) until both sides
    of every vertex's equation differ by less than ``tolerance`` relative to its rank. As the
    graph is undirected the equations are symmetric in rank/deg, so conjugate gradients
    solve them in about half the rounds that repeating the equation takes.

    The directed edge list is partitioned and sorted on its source once and kept, so each
    round shuffles only one number per edge, added up beforehand where edges meet.
    """
    coded, index = index_vertices(edges)
    return _decode(_pagerank(coded, damping, tolerance, partitions), index, "vertex") \
        .select("vertex", "rank")


def _pagerank(edges: DataFrame, damping: float, tolerance: float, partitions: int | None) -> DataFrame:
    spark = edges.sparkSession
    folder = scratch_location(spark, "pagerank")
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    directed = both_directions(edges).repartition(n_parts, "src").sortWithinPartitions("src").persist()
    deg = _stored(directed.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("degree")), folder, "degrees")
    base = (1.0 - damping) / max(deg.count(), 1)
    # ``gap``: by how much the equation's right side exceeds the rank; ``step``: the next change of rank/degree.
    state = deg.select("vertex", "degree", F.lit(0.0).alias("rank"), F.lit(base).alias("gap"), (F.lit(base) / F.col("degree")).alias("step"))
    for number in count(1):
        if state.filter(F.abs("gap") >= tolerance * F.abs(F.col("rank") + F.col("gap"))).isEmpty():
            break
        near = (directed.join(state.select(F.col("vertex").alias("src"), "step"), "src")
                .groupBy(F.col("dst").alias("vertex")).agg(F.sum("step").alias("near")))
        # What a change by ``step`` takes from the gap.
        pulled = _stored(state.join(near, "vertex").withColumn("pull", F.col("degree") * F.col("step") - damping * F.col("near")).drop("near"),
                         folder, f"round-{number}")
        sums = pulled.agg(F.sum(F.col("step") * F.col("pull")).alias("curve"), F.sum(F.col("gap") * F.col("gap") / F.col("degree")).alias("before"),
                          F.sum(F.col("gap") * F.col("pull") / F.col("degree")).alias("mixed"),
                          F.sum(F.col("pull") * F.col("pull") / F.col("degree")).alias("pulls")).first()
        size = sums.before / sums.curve
        after = sums.before - 2 * size * sums.mixed + size * size * sums.pulls
        gap = F.col("gap") - size * F.col("pull")
        state = pulled.select("vertex", "degree", (F.col("rank") + size * F.col("degree") * F.col("step")).alias("rank"), gap.alias("gap"),
                              (gap / F.col("degree") + after / sums.before * F.col("step")).alias("step"))
    directed.unpersist()
    return state.select("vertex", (F.col("rank") + F.col("gap")).alias("rank"))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``vertex, triangles``: closed pairs of neighbours, for every vertex with an edge."""
    coded, index = index_vertices(edges, by_degree=True)
    vertices = index.select(F.col("id").alias("vertex"))
    return _decode(_triangle_counts(coded, vertices), index, "vertex").select("vertex", "triangles")


def _triangle_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Triangle counts of ``vertices`` on an edge list with ``src < dst``, numbered by degree.

    Each triangle u < v < w appears exactly once: on the edge from u to v, as a
    w that both of them list. An edge carries what u lists after v as one row,
    where a row for every pair of u's neighbours would be several times larger.
    """
    # Stored first, so that the join below can split a vertex with very many edges.
    lists = _stored(edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("larger")),
                    scratch_location(edges.sparkSession, "triangles"), "lists")
    sides = (lists.select(F.col("src").alias("u"), "larger", F.posexplode("larger").alias("place", "v"))
             .filter(F.col("place") + 1 < F.size("larger"))
             .select("u", "v", F.slice("larger", F.col("place") + 2, F.size("larger")).alias("after")))
    closed = (sides.join(lists.select(F.col("src").alias("v"), "larger"), "v")
              .select("u", "v", F.explode(F.array_intersect("after", "larger")).alias("w")))
    corners = closed.select(F.explode(F.array("u", "v", "w")).alias("vertex"))
    counts = corners.groupBy("vertex").agg(F.count("*").alias("triangles"))
    return (vertices.join(counts, "vertex", "left")
            .select("vertex", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def common_neighbour_suggestions(edges: DataFrame, k: int = 10, first_prefix: int = 16,
                                 hub_degree: int | None = None) -> DataFrame:
    """``vertex, rank, suggestion, common``: per vertex, the ``k`` non-neighbours sharing most neighbours.

    Runs on order-preserving long codes, so ties still break by the original
    id, and decodes only the ``k`` rows per vertex at the end.
    """
    coded, index = index_vertices(edges, ordered=True)
    ranked = _common_neighbour_suggestions(coded, k, first_prefix, hub_degree)
    named = _decode(_decode(ranked.withColumnRenamed("suggestion", "q"), index, "vertex"), index, "q")
    return named.select("vertex", "rank", F.col("q").alias("suggestion"), "common")


def _common_neighbour_suggestions(edges: DataFrame, k: int, first_prefix: int, hub_degree: int | None) -> DataFrame:
    """The suggestions on vertex codes (see ``common_neighbour_suggestions``).

    Candidates are ranked by the number of common neighbours, then by id. The
    count splits by the kind of common neighbour m:

    * light m (degree at most ``hub_degree``, sqrt(2|E|) by default): every pair of
      m's neighbours is enumerated, so this part costs at most sqrt(2|E|) * 2|E| rows;
    * hubs: at most sqrt(2|E|) vertices have a higher degree. Each vertex carries the
      number of its set of neighbouring hubs, and what two sets share is looked up.

    Candidates reached through a light neighbour get their exact total count.
    Candidates reached only through hubs score exactly the shared hubs, so
    among those with the same set only the lowest ids can make the top k.
    Those are taken from the front of each set's id-ordered member list, a
    prefix that doubles until it holds k usable members for every vertex that
    still needs them; vertices whose k-th light candidate already beats every
    hub-only score skip this step. No hub neighbourhood is ever paired up.
    """
    checkpoint_root(edges.sparkSession)
    directed = both_directions(edges).checkpoint()
    if hub_degree is None:
        hub_degree = math.isqrt(directed.count())
    deg = directed.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("degree")).checkpoint()
    hubs = deg.filter(F.col("degree") > hub_degree).select("vertex").checkpoint()
    near = (directed.join(hubs.select(F.col("vertex").alias("dst")), "dst")
            .groupBy(F.col("src").alias("vertex")).agg(F.sort_array(F.collect_list("dst")).alias("hubs"))).checkpoint()
    # Different sets of hubs, numbered; the checkpoint fixes the numbers.
    sets = near.groupBy("hubs").agg(F.count("*").alias("size")).withColumn("mask", F.monotonically_increasing_id()).checkpoint()
    members = near.join(sets, "hubs").select("vertex", "mask").checkpoint()
    vmask = deg.select("vertex").join(members, "vertex", "left").checkpoint()

    # Pairs through light middles, generated once per unordered pair; each
    # endpoint carries the number of its hub set, so pairs need no join with vertices.
    light = (directed.join(hubs.select(F.col("vertex").alias("src")), "src", "left_anti")
             .join(vmask.select(F.col("vertex").alias("dst"), "mask"), "dst")
             .select(F.col("src").alias("m"), F.col("dst").alias("x"), F.col("mask").alias("mx")))
    def best_of_part(chosen: Callable[[str], Column]) -> DataFrame:
        wedges = (light.filter(chosen("x")).join(light.select("m", F.col("x").alias("y"), F.col("mx").alias("my")), "m")
                  .filter(F.col("x") < F.col("y"))
                  .groupBy(F.col("x").alias("p"), F.col("y").alias("q"))
                  .agg(F.count("*").alias("light"), F.first("mx").alias("mp"), F.first("my").alias("mq")))
        wedges = wedges.join(directed.select(F.col("src").alias("p"), F.col("dst").alias("q")), ["p", "q"], "left_anti")
        wedges = wedges.join(sets.select(F.col("mask").alias("mp"), F.col("hubs").alias("hp")), "mp", "left") \
            .join(sets.select(F.col("mask").alias("mq"), F.col("hubs").alias("hq")), "mq", "left")
        both = F.col("hp").isNotNull() & F.col("hq").isNotNull()
        common = (F.col("light") + F.when(both, _shared("hp", "hq")).otherwise(0)).cast("bigint").alias("common")
        # One row a pair until here; each end then gets its own.
        ends = F.explode(F.array(F.struct("p", "q"), F.struct(F.col("q").alias("p"), F.col("p").alias("q")))).alias("ends")
        scored = wedges.select(common, ends).select("ends.p", "ends.q", "common")
        return top_k_per_group_columns(scored, "p", k).drop("rank")

    # A pair is counted whole in the part of its smaller end, so the best of all parts are the best.
    middles = deg.filter(F.col("degree") <= hub_degree)
    pairs = middles.agg(F.sum(F.expr("degree * (degree - 1) div 2"))).first()[0] or 0
    parts = _in_parts(best_of_part, pairs, scratch_location(edges.sparkSession, "suggestions"))
    best_light = top_k_per_group_columns(parts, "p", k).checkpoint()

    # Vertices whose hub-only candidates could still enter the top k.
    tenth = best_light.filter(F.col("rank") == k).select("p", F.col("common").alias("c_k"), F.col("q").alias("q_k"))
    needy = (members.join(sets.select("mask", F.size("hubs").alias("most")), "mask").select(F.col("vertex").alias("p"), F.col("mask").alias("mp"), "most")
             .join(tenth, "p", "left")
             .filter(F.col("c_k").isNull() | (F.col("most") >= F.col("c_k"))))
    # How many hubs two sets share, for every two that share any.
    in_set = sets.select("mask", "size", F.explode("hubs").alias("hub"))
    overlaps = (in_set.select(F.col("mask").alias("mp"), "hub").join(in_set, "hub")
                .groupBy("mp", "mask", "size").agg(F.count("*").alias("score"))).checkpoint()
    wanted = (needy.join(overlaps, "mp")
              .filter(F.col("c_k").isNull() | (F.col("score") >= F.col("c_k")))
              # On a tie with the k-th light candidate only smaller ids can win.
              .withColumn("bound", F.when(F.col("score") == F.col("c_k"), F.col("q_k")))
              .select("p", "mask", "size", "score", "bound")).checkpoint()

    neighbours = directed.select(F.col("src").alias("p"), F.col("dst").alias("q"))
    found = []
    prefix_len = first_prefix
    pending = wanted
    while not pending.isEmpty():
        prefix = top_k_per_group(members.select(F.col("vertex").alias("q"), "mask"), ["mask"], [F.asc("q")], prefix_len, rank_col="pos")
        last = prefix.groupBy("mask").agg(F.max("q").alias("last_q"))
        usable = (pending.join(prefix, "mask")
                  .filter((F.col("q") != F.col("p")) & (F.col("bound").isNull() | (F.col("q") < F.col("bound"))))
                  .join(neighbours, ["p", "q"], "left_anti"))
        counted = (pending.join(usable.groupBy("p", "mask").agg(F.count("*").alias("got")), ["p", "mask"], "left")
                   .join(last, "mask")
                   .withColumn("done", (F.coalesce("got", F.lit(0)) >= k) | (F.col("size") <= prefix_len)
                               | (F.col("bound").isNotNull() & (F.col("last_q") >= F.col("bound"))))).checkpoint()
        done = counted.filter("done").select("p", "mask")
        found.append(top_k_per_group(usable.join(done, ["p", "mask"]), ["p", "mask"], [F.asc("q")], k,
                                     rank_col=None).select("p", "q", F.col("score").alias("common")).checkpoint())
        pending = counted.filter(~F.col("done")).select("p", "mask", "size", "score", "bound")
        prefix_len *= 4

    candidates = best_light.select("p", "q", "common")
    for part in found:
        candidates = candidates.unionByName(part)
    # A light candidate's exact count is never below its hub-only score; keep the larger.
    candidates = candidates.groupBy("p", "q").agg(F.max("common").alias("common"))
    ranked = top_k_per_group_columns(candidates, "p", k)
    return ranked.select(F.col("p").alias("vertex"), F.col("rank").cast("int").alias("rank"),
                         F.col("q").alias("suggestion"), "common")


def top_k_per_group_columns(df: DataFrame, group: str, k: int) -> DataFrame:
    """Top ``k`` rows per ``group`` by ``common`` descending, then ``q`` ascending, numbered."""
    return top_k_per_group(df, [group], [F.desc("common"), F.asc("q")], k)


def _shared(left: str, right: str) -> Column:
    """How many items two array columns share."""
    return F.size(F.array_intersect(left, right))


def group_suggestions(memberships: DataFrame, group_col: str, member_col: str, k: int = 10,
                      hub_degree: int | None = None) -> DataFrame:
    """``group_col, rank, suggestion, links``: the ``k`` outsiders linked to most members of each group.

    Two vertices are linked if some group holds both. ``links`` counts the group's members that the
    outsider is linked to; ties go to the smaller id. ``memberships`` are distinct.

    Neighbours are listed for members of ordinary degree only. For hubs, whose degree exceeds
    ``hub_degree`` (sqrt(2|E|) by default), an outsider found that way looks up its links to them.
    An outsider linked to hubs alone scores the same for every group with the same hubs, so these share
    one list in order of links and id. Its first ``k`` entries, and one more for each member that may
    stand among them, hold all that can reach the group's top ``k``.
    """
    spark = memberships.sparkSession
    folder = scratch_location(spark, "group-suggestions")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    held = stored(memberships.select(F.col(group_col).alias("g"), F.col(member_col).alias("m")), "held")
    links = stored(both_directions(undirected_edges(held, "g", "m")).select(F.col("src").alias("m"), F.col("dst").alias("q")), "links")
    if hub_degree is None:
        hub_degree = math.isqrt(links.count())
    degree = stored(links.groupBy("m").agg(F.count("*").alias("degree")), "degrees")
    hubs = stored(degree.filter(F.col("degree") > hub_degree).select("m"), "hubs")
    hub_links = stored(links.join(hubs, "m", "left_semi"), "hub-links")

    with_hubs = stored(held.join(hubs, "m", "left_semi"), "with-hubs")

    sizes = held.groupBy("g").agg(F.count("*").alias("size"))
    sets = stored(with_hubs.groupBy("g").agg(F.sort_array(F.collect_list("m")).alias("hub_set")).join(sizes, "g"), "hub-sets")
    longest = sets.groupBy("hub_set").agg((F.max("size") + k).alias("longest"))
    shared = (longest.select("hub_set", "longest", F.explode("hub_set").alias("m")).join(hub_links, "m")
              .groupBy("hub_set", "longest", "q").agg(F.count("*").alias("hubs")))
    most = longest.agg(F.max("longest")).first()[0] or k
    front = stored(top_k_per_group(shared, ["hub_set"], [F.desc("hubs"), F.asc("q")], most, "place"), "front")
    only_hubs = sets.join(front, "hub_set").filter(F.col("place") <= F.col("size") + k).select("g", "q", "hubs")

    none = F.lit(0).cast("long")

    def best_of_part(chosen: Callable[[str], Column]) -> DataFrame:
        own = held.filter(chosen("g"))
        listed = own.join(hubs, "m", "left_anti").join(links, "m").groupBy("g", "q").agg(F.count("*").alias("listed"))
        looked_up = listed.select("g", "q").join(with_hubs, "g").join(hub_links, ["m", "q"]).groupBy("g", "q").agg(F.count("*").alias("hubs"))
        found = (listed.select("g", "q", "listed", none.alias("hubs"))
                 .unionByName(looked_up.unionByName(only_hubs.filter(chosen("g"))).select("g", "q", none.alias("listed"), "hubs"))
                 .groupBy("g", "q").agg((F.sum("listed") + F.max("hubs")).alias("links"))
                 .join(own.select("g", F.col("m").alias("q")), ["g", "q"], "left_anti"))
        return top_k_per_group(found, ["g"], [F.desc("links"), F.asc("q")], k)

    pairs = held.join(degree.filter(F.col("degree") <= hub_degree), "m").agg(F.sum("degree")).first()[0] or 0
    best = _in_parts(best_of_part, pairs, f"{folder}/best")
    return best.select(F.col("g").alias(group_col), F.col("rank").cast("int"), F.col("q").alias("suggestion"), "links")
