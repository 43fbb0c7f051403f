"""The nearest known location of a position, by distance on the globe.

Positions and places become points on the unit sphere, and space is cut into
cubes.  Cubes know neither meridians nor poles, so the 180th meridian needs no
special case.  Starting from large cubes, each step keeps for every cube the
places that can be nearest to some point in it and hands those to the smaller
cubes inside that hold positions.  Lists shrink as fast as cubes multiply.  A reading is then compared with the few places of its
smallest cube; readings are never paired with all places, and only the cubes
are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.functions.text import to_number
from parcelscope.operators.sizing import bounded_broadcast

EARTH_KM = 6371.0
# Places at most this much farther away than the nearest one count as equal.
TIE_KM = 0.001
# The first cubes have the globe's radius as their side; each further level
# splits the side into this many parts, down to 2 km.
SPLIT = 5
LEVELS = 6
_AXES = ("x", "y", "z")


def usable_positions(rows: DataFrame) -> DataFrame:
    """Rows whose latitude and longitude spell numbers on the globe, with
    those numbers as ``lat`` and ``lon``."""
    return (rows.withColumns({"lat": to_number("latitude"), "lon": to_number("longitude")})
            .filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)))


def distance_km(lat_a, lon_a, lat_b, lon_b) -> Column:
    """Great-circle distance between two positions in degrees."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    part = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return F.asin(F.sqrt(F.least(part, F.lit(1.0)))) * F.lit(2 * EARTH_KM)


def _point() -> dict[str, Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _side(level: int) -> float:
    return SPLIT ** -level


def _cubes(points: DataFrame, level: int) -> DataFrame:
    """The rows with the cube of this level that each point lies in."""
    return points.withColumns({f"c{a}": F.floor(F.col(a) / F.lit(_side(level))) for a in _AXES})


_CUBE = [f"c{a}" for a in _AXES]


def _possible(pairs: DataFrame, level: int) -> DataFrame:
    """Of each cube's places, those that may be nearest to a point inside."""
    side = _side(level)
    squares = [(F.col(a) - (F.col(f"c{a}") + 0.5) * F.lit(side)) ** 2 for a in _AXES]
    to_center = F.sqrt(reduce(lambda a, b: a + b, squares))
    # Any point is at most half a diagonal away from the centre.
    slack = side * 3 ** 0.5 + 1.1 * TIE_KM / EARTH_KM
    return (pairs.withColumn("_d", to_center)
            .withColumn("_least", F.min("_d").over(Window.partitionBy(*_CUBE)))
            .filter(F.col("_d") <= F.col("_least") + F.lit(slack)).drop("_d", "_least"))


def places_by_cube(positions: DataFrame, places: DataFrame) -> DataFrame:
    """For every smallest cube that holds positions (``x``, ``y``, ``z``), the
    places that may be nearest to one of them."""
    occupied = _cubes(positions.select(*_AXES), LEVELS - 1).select(*_CUBE).distinct().checkpoint()

    def cubes(level: int) -> DataFrame:
        scale = SPLIT ** (LEVELS - 1 - level)
        return occupied.select(*[F.floor(F.col(c) / scale).alias(c) for c in _CUBE]).distinct()

    # The first level has three cubes along each axis.
    everywhere = places
    for c in _CUBE:
        everywhere = everywhere.withColumn(c, F.explode(F.array(*[F.lit(k).cast("long") for k in (-1, 0, 1)])))
    pairs = _possible(everywhere.join(cubes(0), _CUBE), 0)
    for level in range(1, LEVELS):
        inner = cubes(level).select(*_CUBE, *[F.floor(F.col(c) / SPLIT).alias(f"_{c}") for c in _CUBE])
        outer = pairs.select("doc_id", "lat", "lon", *_AXES, *[F.col(c).alias(f"_{c}") for c in _CUBE])
        pairs = _possible(outer.join(inner, [f"_{c}" for c in _CUBE]).drop(*[f"_{c}" for c in _CUBE]),
                          level)
    return pairs.groupBy(*_CUBE).agg(F.collect_list(F.struct("doc_id", "lat", "lon")).alias("_near"))


def nearest_location(readings: DataFrame, places: DataFrame) -> DataFrame:
    """The nearest place of every reading with a usable position.

    Output: seq, shipment_number, doc_id and distance_km.  Of the places
    within a metre of the nearest one, the smallest ``doc_id`` counts.
    Without any usable place there are no rows.
    """
    here = usable_positions(readings).select("seq", "shipment_number", "lat", "lon").withColumns(_point())
    known = usable_positions(places).select("doc_id", "lat", "lon").withColumns(_point())
    near, _ = bounded_broadcast(places_by_cube(here, known).checkpoint())
    found = (_cubes(here, LEVELS - 1).join(near, _CUBE)
             .withColumn("_all", F.transform("_near", lambda p: F.struct(
                 distance_km(F.col("lat"), F.col("lon"), p.lat, p.lon).alias("km"), p.doc_id.alias("doc_id"))))
             .withColumn("_most", F.array_min("_all").km + F.lit(TIE_KM))
             .withColumn("_best", F.array_min(F.transform(
                 F.filter("_all", lambda p: p.km <= F.col("_most")),
                 lambda p: F.struct(p.doc_id.alias("doc_id"), p.km.alias("km"))))))
    return found.select("seq", "shipment_number", "_best.doc_id", F.col("_best.km").alias("distance_km"))
