"""Graph traversals whose iteration count is logarithmic in the path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from funnelworks.operators.frames import union_all
from funnelworks.operators.joins import salted_join
from funnelworks.operators.skew import profile_keys
from funnelworks.runtime import materialize


def trace_to_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its ``root``, the first ancestor that has no ``parent``.

    ``edges`` has one row per non-root node. ``depth`` is the number of edges to the root. Both
    ``root`` and ``depth`` are null for nodes that are on a cycle or lead into one.

    Each iteration doubles the distance covered by unresolved nodes (pointer jumping). If an
    iteration resolves no nodes, the rest all end in cycles and the traversal stops.
    """
    pending = materialize(
        edges.selectExpr("node", "parent AS root", "1L AS depth", "false AS finished")
    )
    resolved = [pending.limit(0)]
    prev_pending_count = None
    while (profile := profile_keys(pending, ["root"])).rows not in (
        0,
        prev_pending_count,
    ):
        prev_pending_count = profile.rows
        ancestors = union_all([pending, *resolved]).toDF(
            "root", "further", "more", "arrived"
        )
        advanced = materialize(
            salted_join(pending, ancestors, ["root"], "left", profile).selectExpr(
                "node",
                "coalesce(further, root) AS root",
                "depth + coalesce(more, 0) AS depth",
                "coalesce(arrived, true) AS finished",
            )
        )
        resolved.append(advanced.where("finished"))
        pending = advanced.where("NOT finished")
    return union_all([*resolved, pending.select("node")]).drop("finished")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component``'s smallest node.

    The smallest node itself is omitted. Each iteration links every node to its smallest neighbour
    and contracts the resulting trees, which at least halves the graph every two iterations. One
    iteration's roots are the next one's nodes, so the contractions are resolved in reverse order.
    """
    edges = _canonicalize_edges(edges)
    contractions = []
    while (a_profile := profile_keys(edges, ["a"])).rows:
        parents = edges.groupBy("a").agg(F.min("b")).toDF("node", "parent")
        roots = trace_to_roots(parents).select("node", "root")
        contractions.append(roots)
        joined = salted_join(edges, roots.toDF("a", "new_a"), ["a"], "left", a_profile)
        joined = salted_join(
            joined, roots.toDF("b", "new_b"), ["b"], "left", profile_keys(edges, ["b"])
        )
        edges = _canonicalize_edges(
            joined.selectExpr("coalesce(new_a, a) AS a", "coalesce(new_b, b) AS b")
        )

    resolved = contractions.pop() if contractions else edges.toDF("node", "root")
    for roots in reversed(contractions):
        remapped = salted_join(roots, resolved.toDF("root", "final"), ["root"], "left")
        resolved = materialize(
            resolved.union(remapped.select("node", coalesce("final", "root")))
        )
    return resolved.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    oriented = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return materialize(oriented.distinct())
