"""Great-circle neighbour search on a latitude/longitude grid.

Points are binned into cells whose height in latitude equals the search
radius. Each point on the probing side is copied once to every cell that can
hold a point within the radius (three latitude bands, and as many longitude
cells as the radius spans at that latitude), and an equi-join on the cell
finds the candidates, which an exact haversine distance then filters. No
pairs are formed between points in far-apart cells, so the work grows with
the number of true neighbours rather than with the square of the catalog.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions.columns import haversine_km
from wxlake.schemas import EARTH_RADIUS_KM
from wxlake.workspace import shared_root, stored

KM_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_KM / 360.0


def with_degrees(stations: DataFrame) -> DataFrame:
    """Add ``lat_deg`` and ``lon_deg`` read from the stored coordinate texts; both are null where they name no place."""
    lat, lon = F.col("lat").try_cast("double"), F.col("lon").try_cast("double")
    on_earth = lat.between(-90, 90) & lon.between(-360, 360)
    return stations.withColumn("lat_deg", F.when(on_earth, lat)).withColumn("lon_deg", F.when(on_earth, lon))


def _grid(radius_km: float) -> tuple[float, int]:
    """Cell size in degrees and number of longitude cells for a search radius."""
    size = min(180.0, radius_km / KM_PER_DEGREE)
    return size, max(1, math.ceil(360.0 / size))


def _cells(lat: F.Column, lon: F.Column, size: float, n_lon: int) -> tuple[F.Column, F.Column]:
    band = F.floor((lat + 90.0) / size).cast("long")
    col = F.pmod(F.floor((lon + 180.0) / size).cast("long"), F.lit(n_lon))
    return band, col


def pairs_within(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """All (left, right) point pairs at most ``radius_km`` apart.

    Both sides have ``id, lat_deg, lon_deg``. Returns ``id`` (left),
    ``other_id`` (right) and ``distance_km``. Pairs of a point with itself
    are kept when both sides share ids; callers filter them as needed.
    Points without coordinates are in no pair.
    """
    size, n_lon = _grid(radius_km)
    delta_deg = math.degrees(radius_km / EARTH_RADIUS_KM)
    lat = F.col("lat_deg")
    # Longitude half-width reachable from this latitude, in cells.
    reach_lat = F.abs(lat) + F.lit(delta_deg)
    half_width = F.when(
        reach_lat >= 90.0, F.lit(180.0)
    ).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(radius_km / EARTH_RADIUS_KM))
                                           / F.cos(F.radians(reach_lat))))))
    k = F.ceil(half_width / size).cast("int") + 1
    band, lon_cell = _cells(lat, F.col("lon_deg"), size, n_lon)
    wide = (2 * k + 1) >= n_lon
    lon_offsets = F.when(wide, F.sequence(F.lit(0), F.lit(n_lon - 1))).otherwise(F.sequence(-k, k))
    probes = (
        left.select(F.col("id").alias("_lid"), F.col("lat_deg").alias("_llat"), F.col("lon_deg").alias("_llon"),
                    band.alias("_band"), lon_cell.alias("_lcell"), wide.alias("_wide"), lon_offsets.alias("_offs"))
        .withColumn("_db", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
        .withColumn("_do", F.explode("_offs"))
        .select(
            "_lid", "_llat", "_llon",
            (F.col("_band") + F.col("_db")).alias("_pband"),
            F.when(F.col("_wide"), F.col("_do"))
            .otherwise(F.pmod(F.col("_lcell") + F.col("_do"), F.lit(n_lon))).alias("_pcell"),
        )
    )
    rband, rcell = _cells(F.col("lat_deg"), F.col("lon_deg"), size, n_lon)
    targets = right.select(F.col("id").alias("_rid"), F.col("lat_deg").alias("_rlat"),
                           F.col("lon_deg").alias("_rlon"), rband.alias("_pband"), rcell.alias("_pcell"))
    joined = probes.join(targets, ["_pband", "_pcell"])
    dist = haversine_km(F.col("_llat"), F.col("_llon"), F.col("_rlat"), F.col("_rlon"))
    return joined.select(F.col("_lid").alias("id"), F.col("_rid").alias("other_id"), dist.alias("distance_km")).where(
        F.col("distance_km") <= radius_km
    )


def nearest_neighbours(points: DataFrame, start_km: float = 50.0) -> DataFrame:
    """Nearest other point of every point (``id, neighbor_id, distance_km``).

    Searches within ``start_km`` first and doubles the radius only for the
    points still unresolved, so each round touches fewer probes. A point
    whose nearest neighbour lies within the searched radius is exact, since
    every point within that radius was compared. Ties go to the smaller id.
    Points without coordinates have no neighbour and a null distance.
    Each round's result is checkpointed to cut the lineage.
    """
    shared_root(points.sparkSession)
    radius = start_km
    placed = F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull()
    points, nowhere = points.where(placed), points.where(~placed)
    pending = points
    found = None
    half_circumference = math.pi * EARTH_RADIUS_KM
    while True:
        pairs = pairs_within(pending, points, radius).where(F.col("id") != F.col("other_id"))
        best = pairs.groupBy("id").agg(
            F.min(F.struct("distance_km", "other_id")).alias("b")
        ).select("id", F.col("b.other_id").alias("neighbor_id"), F.col("b.distance_km").alias("distance_km"))
        best = best.checkpoint(eager=True)
        found = best if found is None else found.unionByName(best)
        if radius >= half_circumference:
            break
        pending = pending.join(best.select("id"), "id", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        radius *= 2
    return found.unionByName(nowhere.select("id"), allowMissingColumns=True)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` (either direction).
    Each round ties the neighbours of a vertex to the smallest one among them,
    first the larger neighbours and then the smaller ones. Edges never grow in
    number, and soon every component is a star around its smallest vertex,
    however long its chains were. Each round is stored in the shared
    checkpoint folder.
    """
    ends = edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    ties = stored(ends.distinct(), "ties")
    while True:
        seen = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
        both = ties.select(seen.alias("e")).select("e.src", "e.dst")
        smallest = both.groupBy("src").agg(F.least(F.min("dst"), "src").alias("low"))
        up = both.where("dst > src").join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        lowest = up.groupBy("src").agg(F.min("dst").alias("low"))
        down = up.join(lowest, "src").select(F.when(F.col("dst") == F.col("low"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("low").alias("dst"))
        ties = stored(down.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct(), "ties")
        # In a star no vertex has two ties, or one to a smaller and one to a larger vertex.
        used = ties.select(F.col("src").alias("id"), F.lit(1).alias("tied"), F.lit(0).alias("holds")).unionByName(
            ties.select(F.col("dst").alias("id"), F.lit(0).alias("tied"), F.lit(1).alias("holds")))
        if used.groupBy("id").agg(F.sum("tied").alias("tied"), F.max("holds").alias("holds")).where("tied > 1 OR tied = 1 AND holds = 1").isEmpty():
            break
    return vertices.select("id").distinct().join(ties.withColumnsRenamed({"src": "id", "dst": "label"}), "id", "left").select(
        "id", F.coalesce("label", "id").alias("label"))
