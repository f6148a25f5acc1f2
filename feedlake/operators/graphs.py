"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration. Traversal depth is unbounded, and no step collects a node's full
adjacency list.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.joins import broadcast_if_small, join_lookup
from feedlake.runtime.workspace import materialize, scratch_folder
from feedlake.storage.tables import VERSION, VersionedTable

_STEPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` for undirected `edges(a, b)` with no self-loops.

    Each iteration contracts every node into its minimum-hash neighbour, which shrinks the graph by
    a constant factor even along chains (Bögeholz et al., "In-database connected component
    analysis", 2020). The first iteration orders by node id instead, so a star centred on its
    smallest node converges immediately. Each component is labelled with an arbitrary member.
    """
    mappings: list[DataFrame] = []
    for seed in count():
        mappings.append(materialize(_min_hash_neighbours(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break
    components = mappings.pop().drop("degree")
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        joined = join_lookup(mapping, final_labels, ["component"], "left")
        components = materialize(
            joined.selectExpr("node", "coalesce(final, component) AS component")
        )
    return components


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-ranked of itself and its neighbours."""
    ranks = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)) if seed else F.lit(0),
            F.col(endpoint).alias("end"),
        )
        for endpoint in "ab"
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranks).alias("least")
    )
    component = F.min("least")["end"].alias("component")
    return endpoints.groupBy("node").agg(component, F.count("*").alias("degree"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace edge endpoints with their components, dropping self-loops and duplicates."""
    for endpoint in "ab":
        lookup = mapping.selectExpr(
            f"node AS {endpoint}", f"component AS new_{endpoint}", "degree"
        )
        edges = join_lookup(edges, lookup, [endpoint], frequency="degree").drop(
            "degree"
        )
    cross_edges = edges.filter("new_a != new_b")
    return cross_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


def find_nearest_origins(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from `origins(node)`.

    Nodes are neighbours if they share a hub in the distinct `links(node, hub)`. Traversing through
    hubs avoids enumerating neighbour pairs. Returns `node`, `n_hops` and the nearest `origin` for
    every reachable node, with ties broken by the smallest origin.

    A hub's links are pruned once it is visited, so each iteration reads less than the last.
    """
    hub_sizes = links.groupBy("hub").agg(F.count("*").alias("size")).filter("size > 1")
    unvisited = materialize(
        join_lookup(links, hub_sizes, ["hub"], frequency="size").drop("size")
    )
    spark = links.sparkSession
    min_origin = F.min("origin").alias("origin")
    next_frontier = origins.selectExpr("node", "node AS origin")
    levels = VersionedTable(spark, scratch_folder(spark), next_frontier.schema)
    for n_hops in count():
        levels.append(next_frontier, n_hops)
        frontier = levels.read(under=[n_hops]).drop(VERSION)
        if frontier.isEmpty():
            return levels.read().selectExpr(
                "node", "origin", f"int({VERSION}) AS n_hops"
            )
        hubs = (
            unvisited.join(broadcast_if_small(frontier), "node")
            .groupBy("hub")
            .agg(min_origin)
        )
        labelled_links = materialize(join_lookup(unvisited, hubs, ["hub"], "left"))
        unvisited = labelled_links.filter("origin IS NULL").drop("origin")
        reached = (
            labelled_links.filter("origin IS NOT NULL").groupBy("node").agg(min_origin)
        )
        # Nodes from earlier levels have no links left, so only the frontier needs excluding.
        next_frontier = reached.join(broadcast_if_small(frontier), "node", "left_anti")


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each chain in `links(name, target)` to its terminal name. `name` must be unique.

    Adds `is_loop`, `final_name` and `n_hops`; the last two are null for loops. Uses pointer
    jumping, so each iteration multiplies the length of unresolved paths. A chain contains chains
    of every shorter length, so if an iteration resolves none, all remaining paths lead to cycles.
    """
    paths = materialize(
        links.selectExpr(
            "name", "target", "target AS reached", "1L AS n_hops", "false AS ended"
        )
    )
    prev_n_unresolved = None
    while (n_unresolved := paths.filter("NOT ended").count()) not in (
        0,
        prev_n_unresolved,
    ):
        extended = paths.filter("NOT ended")
        for _ in range(_STEPS_PER_PASS):
            extended = _extend_paths(extended, paths)
        paths = materialize(
            extended.unionByName(paths.filter("ended")).hint("rebalance")
        )
        prev_n_unresolved = n_unresolved
    return paths.selectExpr(
        "name",
        "target",
        "if(ended, reached, NULL) AS final_name",
        "int(if(ended, n_hops, NULL)) AS n_hops",
        "NOT ended AS is_loop",
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path from its endpoint, or mark it ended if there is none.

    Both sides of the join are plain shuffles, so adaptive query execution can split partitions
    skewed by a common endpoint.
    """
    continuations = known_paths.selectExpr(
        "name AS reached",
        "reached AS next",
        "n_hops AS more_hops",
        "ended AS next_ended",
    )
    return paths.join(continuations, "reached", "left").selectExpr(
        "name",
        "target",
        "coalesce(next, reached) AS reached",
        "n_hops + coalesce(more_hops, 0) AS n_hops",
        "coalesce(next_ended, true) AS ended",
    )
