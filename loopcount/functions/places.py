"""Places: a sort key that keeps neighbours together, and points in polygons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 16
"""Steps of a coordinate: 2 to this power, from one end of the earth to the other."""


def _spread(number: Column) -> Column:
    """The bits of a ``BITS``-bit number with a zero before each."""
    masks = [(8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)]
    return reduce(lambda x, step: x.bitwiseOR(F.shiftleft(x, step[0])).bitwiseAND(F.lit(step[1])), masks, number)


def place_key(lon: Column, lat: Column) -> Column:
    """A point's place on a curve that fills the map quarter by quarter (Morton order).

    Rows sorted by it have their neighbours near, so a stretch of them covers a
    small area.  Null without two finite coordinates; places off the map count
    as its edge.
    """
    def steps(degrees: Column, most: int) -> Column:
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), (degrees + most) / (2 * most)))
        return F.when(~F.isnan(degrees), F.floor(share * ((1 << BITS) - 1)).cast("long"))

    return _spread(steps(lon, 180)) + 2 * _spread(steps(lat, 90))


def in_polygon(lon: Column, lat: Column, corners: Column) -> Column:
    """Whether a point lies in a simple polygon, its edges included.

    ``corners`` is an array of structs ``lon, lat`` in order around the polygon.
    """
    ends = F.concat(F.slice(corners, 2, F.greatest(F.size(corners) - 1, F.lit(0))), F.slice(corners, 1, 1))
    edges = F.arrays_zip(corners.alias("a"), ends.alias("b"))

    def side(e: Column) -> Column:
        """Above 0 where the point is left of the edge, 0 where it is on its line."""
        return (e.b.lon - e.a.lon) * (lat - e.a.lat) - (e.b.lat - e.a.lat) * (lon - e.a.lon)

    def on(e: Column) -> Column:
        within = lambda x, a, b: (x >= F.least(a, b)) & (x <= F.greatest(a, b))
        return (side(e) == 0) & within(lon, e.a.lon, e.b.lon) & within(lat, e.a.lat, e.b.lat)

    def crossed(e: Column) -> Column:
        """Whether the line from the point eastwards crosses the edge."""
        up = (e.a.lat <= lat) & (lat < e.b.lat) & (side(e) > 0)
        return up | ((e.b.lat <= lat) & (lat < e.a.lat) & (side(e) < 0))

    return F.exists(edges, on) | (F.size(F.filter(edges, crossed)) % 2 == 1)
