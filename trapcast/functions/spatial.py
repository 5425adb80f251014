"""Planar squared distance and the nearest-station search.

Distances are deliberately planar, ``dlat^2 + dlon^2`` in raw degrees: the models were built on
that measure and great-circle distance can pick another station near the bisector.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """``(lat1 - lat2)^2 + (lon1 - lon2)^2`` in raw degrees."""
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return dlat * dlat + dlon * dlon


# Stations in one broadcast, 24 bytes each.
BLOCK_STATIONS = 1_000_000


def closest(lat: np.ndarray, lon: np.ndarray, stations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least squared distance and station id for each position; equal distances give the lower id.

    ``stations`` has fields id, lat and lon and is sorted by lat. From a position's latitude the
    search goes both ways, and ends where the latitude alone is further off than the best so far.
    """
    best, ids = np.full(len(lat), np.inf), np.full(len(lat), np.iinfo(np.int64).max)
    start = np.searchsorted(stations["lat"], lat)
    for step, first in ((1, start), (-1, start - 1)):
        left, at = np.arange(len(lat)), first
        while len(left):
            inside = (at >= 0) & (at < len(stations))
            left, at = left[inside], at[inside]
            near = stations[at]
            north = lat[left] - near["lat"]
            open_ = north * north <= best[left]
            left, at, near, north = left[open_], at[open_], near[open_], north[open_]
            east = lon[left] - near["lon"]
            found = north * north + east * east
            better = (found < best[left]) | ((found == best[left]) & (near["id"] < ids[left]))
            best[left[better]], ids[left[better]] = found[better], near["id"][better]
            at = at + step
    return best, ids


def _blocks(stations: DataFrame, size: int) -> Iterator[np.ndarray]:
    """Stations with a position, sorted by latitude, in arrays of at most ``size``."""
    rows = stations.select(F.col("station_id").cast("bigint"), F.col("latitude").cast("double"), F.col("longitude").cast("double")
                           ).dropna().orderBy("latitude").toLocalIterator()
    while block := list(islice(rows, size)):
        yield np.array([tuple(r) for r in block], [("id", np.int64), ("lat", float), ("lon", float)])


def nearest_of(stations: DataFrame, lat: Column, lon: Column, block: int = BLOCK_STATIONS) -> Column:
    """``struct(dist2, id)`` of the closest station; ties go to the lower id; null position, null.

    The stations are broadcast in blocks of bounded size, and the rows stay where they are. The
    least struct of all blocks is the nearest, as it compares the distance before the id.
    """
    context = stations.sparkSession.sparkContext

    def search(table: Broadcast) -> Column:
        @F.pandas_udf("struct<dist2: double, id: bigint>")
        def nearest(lats: pd.Series, lons: pd.Series) -> pd.DataFrame:
            best, ids = closest(lats.to_numpy(float, na_value=np.nan), lons.to_numpy(float, na_value=np.nan), table.value)
            return pd.DataFrame({"dist2": best, "id": ids})

        return nearest(lat.cast("double"), lon.cast("double"))

    found = [search(context.broadcast(b)) for b in _blocks(stations, block)]
    if not found:
        return F.lit(None).cast("struct<dist2: double, id: bigint>")
    best = F.least(*found) if len(found) > 1 else found[0]
    return F.when(lat.isNotNull() & lon.isNotNull(), best)
