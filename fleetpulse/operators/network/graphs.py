"""Graph questions over grid cells: connected earning zones and flow importance.

Both are iterative DataFrame computations. Each round is a join plus an
aggregation; the result of every round is written with ``checkpoint()`` (to
the cluster's shared checkpoint folder, see :func:`materialize`) so the plan never grows with the
number of rounds and a lost executor recomputes at most one round. Nodes are
grid cells, whose number the map bounds, while edges come from aggregated
rides, never from pairs of rides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.grid import cell_sql
from fleetpulse.operators import cells
from fleetpulse.operators.prepare import distinct_rides, within_distance
from fleetpulse.sources.storage import materialize

BLOCK_ROUNDS = 10


def _label(lon: Column, lat: Column) -> Column:
    """Zone label ordered by longitude, then latitude."""
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def adjacent_pairs(members: DataFrame) -> DataFrame:
    """Pairs of member cells whose indexes each differ by at most 1 (diagonals and self included).

    Every member proposes its nine neighbouring positions and an equi-join keeps
    those that are members, so the work is nine rows per member.
    """
    offsets = F.array(*[F.struct(F.lit(a).alias("da"), F.lit(b).alias("db")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    proposals = members.select(
        F.col("lat_idx").alias("src_lat"), F.col("lon_idx").alias("src_lon"), F.explode(offsets).alias("o")
    ).select("src_lat", "src_lon", (F.col("src_lat") + F.col("o.da")).alias("lat_idx"), (F.col("src_lon") + F.col("o.db")).alias("lon_idx"))
    return proposals.join(members.select("lat_idx", "lon_idx"), ["lat_idx", "lon_idx"]).select(
        "src_lat", "src_lon", F.col("lat_idx").alias("dst_lat"), F.col("lon_idx").alias("dst_lon")
    )


def connected_zones(members: DataFrame) -> DataFrame:
    """Zone label of each member: the member with the smallest ``(lon_idx, lat_idx)`` in its component.

    Min-label propagation along adjacency, with a pointer-jumping step each
    round (a node adopts the label of its label), which shortens long chains
    quickly. Stops when no label changes.
    """
    edges = materialize(adjacent_pairs(members))
    labels = materialize(members.select("lat_idx", "lon_idx", _label(F.col("lon_idx"), F.col("lat_idx")).alias("label")))
    while True:
        spread = edges.join(
            labels.select(F.col("lat_idx").alias("src_lat"), F.col("lon_idx").alias("src_lon"), "label"), ["src_lat", "src_lon"]
        ).select(F.col("dst_lat").alias("lat_idx"), F.col("dst_lon").alias("lon_idx"), "label")
        proposed = spread.groupBy("lat_idx", "lon_idx").agg(F.min("label").alias("label"))
        of_label = proposed.select(
            F.col("lat_idx").alias("l_lat"), F.col("lon_idx").alias("l_lon"), F.col("label").alias("label_of_label")
        )
        jumped = proposed.join(
            of_label, (F.col("label.lat") == F.col("l_lat")) & (F.col("label.lon") == F.col("l_lon")), "left"
        ).select("lat_idx", "lon_idx", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), ["lat_idx", "lon_idx"]).where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.isEmpty():
            return labels


def revenue_zones(rides: DataFrame, threshold: float = 50.0, cell_size_mdeg: int = cells.DEFAULT_SIZE, hours=cells.DEFAULT_HOURS) -> DataFrame:
    """Connected zones of adjacent cells earning at least ``threshold`` per active day."""
    values = cells.cell_values(rides, cell_size_mdeg, hours)
    members = materialize(
        values.where(
            F.col("lat_idx").isNotNull() & F.col("lon_idx").isNotNull() & (F.col("value") >= F.lit(float(threshold)))
        )
    )
    labels = connected_zones(members)
    zoned = members.join(labels, ["lat_idx", "lon_idx"])
    sizes = zoned.groupBy("label").agg(F.count(F.lit(1)).alias("zone_cells"), F.sum("value").alias("zone_value"))
    return zoned.join(sizes, "label").select(
        "lat_idx",
        "lon_idx",
        "value",
        F.col("label.lat").alias("zone_lat_idx"),
        F.col("label.lon").alias("zone_lon_idx"),
        "zone_cells",
        "zone_value",
    )


def flow_edges(rides: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE, max_miles: float = 100.0) -> DataFrame:
    """Weighted edges from start cell to stop cell of kept rides with both cells known."""
    kept = distinct_rides(
        rides,
        ["ride_start_latitude", "ride_start_longitude", "ride_stop_latitude", "ride_stop_longitude"],
        where=within_distance(max_miles),
    )
    snapped = kept.selectExpr(
        *cell_sql("ride_start_latitude", "ride_start_longitude", cell_size_mdeg, "src_"),
        *cell_sql("ride_stop_latitude", "ride_stop_longitude", cell_size_mdeg, "dst_"),
    ).toDF("src_lat", "src_lon", "dst_lat", "dst_lon").dropna()
    return snapped.groupBy("src_lat", "src_lon", "dst_lat", "dst_lon").agg(F.count(F.lit(1)).alias("w"))


def flow_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11) -> DataFrame:
    """PageRank of the cells in a weighted flow graph.

    Solves ``r(b) = (1 - d)/N + d * (sum_a r(a) w(a, b) / W(a) + D/N)``, where
    ``D`` is the rank held by cells without outgoing flow. With uniform
    teleport and uniform spreading of ``D``, ``r`` is the normalised solution
    of ``x = d * P'^T x + (1 - d)/N``, in which ``P'`` simply has no rows for
    those cells (Del Corso, Gulli and Romani, "Fast PageRank computation via
    a sparse linear system", 2005). That iteration needs no global sum per
    round, so rounds chain lazily in blocks; each block is checkpointed and
    compared with the previous one, and the loop stops when the total
    change over a block falls below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("ranks settle only for a damping from 0 to below 1")
    out_weight = edges.groupBy("src_lat", "src_lon").agg(F.sum("w").alias("out_w"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Links by source cell and nodes by cell share one hash layout, so each
    # round joins ranks to links and to nodes without moving either table.
    links = materialize(
        edges.join(out_weight, ["src_lat", "src_lon"])
        .select("src_lat", "src_lon", "dst_lat", "dst_lon", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "src_lat", "src_lon")
    )
    nodes = materialize(
        edges.select(F.col("src_lat").alias("lat_idx"), F.col("src_lon").alias("lon_idx"))
        .union(edges.select(F.col("dst_lat").alias("lat_idx"), F.col("dst_lon").alias("lon_idx")))
        .distinct()
        .repartition(parts, "lat_idx", "lon_idx")
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    d = float(damping)
    base = F.lit((1.0 - d) / n)
    x = materialize(nodes.withColumn("x", base))
    while True:
        previous = x
        for _ in range(BLOCK_ROUNDS):
            inflow = links.join(
                x.select(F.col("lat_idx").alias("src_lat"), F.col("lon_idx").alias("src_lon"), "x"), ["src_lat", "src_lon"]
            ).groupBy(F.col("dst_lat").alias("lat_idx"), F.col("dst_lon").alias("lon_idx")).agg(
                F.sum(F.col("x") * F.col("p")).alias("inflow")
            )
            x = nodes.join(inflow.repartition(parts, "lat_idx", "lon_idx"), ["lat_idx", "lon_idx"], "left").select(
                "lat_idx", "lon_idx", (base + F.lit(d) * F.coalesce("inflow", F.lit(0.0))).alias("x")
            )
        x = materialize(x)
        change = x.join(previous.withColumnRenamed("x", "old"), ["lat_idx", "lon_idx"]).agg(
            F.sum(F.abs(F.col("x") - F.col("old")))
        ).first()[0]
        if change is None or change < tolerance:
            break
    total = x.select(F.sum("x")).scalar()
    return x.select("lat_idx", "lon_idx", (F.col("x") / total).alias("rank"))


def cell_flow_rank(rides: DataFrame, cell_size_mdeg: int = cells.DEFAULT_SIZE) -> DataFrame:
    """Importance of each cell in the network of ride flows from start to stop cell."""
    return flow_rank(materialize(flow_edges(rides, cell_size_mdeg)))
