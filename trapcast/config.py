"""Constants and the three cleaning presets.

A preset says which feed cells are missing, what a trace amount is worth, which measures a model
uses and how gaps are filled. The presets are:

* ``same_day`` - five measures on the sample date, exact ``M`` is missing, nothing filled.
* ``lagged`` - seven measures for each of the seven days before sampling, ``M`` after trimming
  is missing, trace rain is 0.001, missing rows and cells come from the peer station.
* ``centered`` - seventeen measures for each day from seven before to seven after sampling,
  ``M`` and ``-`` are missing, trace rain and snow are 0.005, linear interpolation within
  station and year, then cells from the peer station.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Every measure column of the raw feed, in file order.
FEED_MEASURES = (
    "tmax", "tmin", "tavg", "depart", "dew_point", "wet_bulb", "heat", "cool",
    "sunrise", "sunset", "code_sum", "depth", "water1", "snow_fall", "precip_total",
    "stn_pressure", "sea_level", "result_speed", "result_dir", "avg_speed",
)

# The seventeen numeric measures; code_sum, depth and water1 are never read as numbers.
NUMERIC_MEASURES = (
    "tmax", "tmin", "tavg", "depart", "dew_point", "wet_bulb", "heat", "cool",
    "sunrise", "sunset", "snow_fall", "precip_total", "stn_pressure", "sea_level",
    "result_speed", "result_dir", "avg_speed",
)

# Species names and their six indicator bits, in the order restuans, territans, pipiens,
# erraticus, salinarius, tarsalis. The mixed pool sets two bits; unspecified counts as pipiens.
SPECIES_BITS = {
    "CULEX RESTUANS": (1, 0, 0, 0, 0, 0),
    "CULEX TERRITANS": (0, 1, 0, 0, 0, 0),
    "CULEX PIPIENS": (0, 0, 1, 0, 0, 0),
    "CULEX PIPIENS/RESTUANS": (1, 0, 1, 0, 0, 0),
    "CULEX ERRATICUS": (0, 0, 0, 1, 0, 0),
    "CULEX SALINARIUS": (0, 0, 0, 0, 1, 0),
    "CULEX TARSALIS": (0, 0, 0, 0, 0, 1),
    "UNSPECIFIED CULEX": (0, 0, 1, 0, 0, 0),
}
SPECIES_BIT_COLUMNS = (
    "sp_restuans", "sp_territans", "sp_pipiens", "sp_erraticus", "sp_salinarius", "sp_tarsalis",
)
# The species a lab can report for a tested pool; requests may also say UNSPECIFIED CULEX.
LAB_SPECIES = tuple(s for s in SPECIES_BITS if s != "UNSPECIFIED CULEX")
UNSPECIFIED_SPECIES = "UNSPECIFIED CULEX"

# Trap aliases applied after the satellite suffix is removed: T234 was renamed T235.
TRAP_ALIASES = {"T234": "T235"}
SATELLITE_SUFFIX = "[ABC]$"

# The fixed score used to check sinks, decisions and metrics:
# 1 / (1 + exp(-(-2.5 + 1.2 p + 0.05 n + 2 s))) with p pipiens-like species, n the pool size,
# s a July-September sample date.
FIXED_SCORE_INTERCEPT = -2.5
FIXED_SCORE_PIPIENS = 1.2
FIXED_SCORE_COUNT = 0.05
FIXED_SCORE_SUMMER = 2.0
FIXED_SCORE_PIPIENS_SPECIES = ("CULEX PIPIENS", "CULEX PIPIENS/RESTUANS", "UNSPECIFIED CULEX")
FIXED_SCORE_SUMMER_MONTHS = (7, 8, 9)

# Seeds and split sizes of the presets.
SHUFFLE_SEED = 123
TRAIN_FRACTION = 0.8
HOLDOUT_FRACTION = 0.33
BOOSTING_SEED = 788942

# Held-out groups fitted at the same time in leave-one-group-out evaluation.
FOLD_PARALLELISM = 4

# Season covered by the feed: 1 May to 31 October.
SEASON_START = (5, 1)
SEASON_END = (10, 31)
SEASON_DAYS = 184


@dataclass(frozen=True)
class ReadingPreset:
    """How one preset reads and fills the weather feed."""

    name: str
    measures: tuple[str, ...]
    missing_tokens: tuple[str, ...]
    trim_before_missing: bool
    trace_columns: tuple[str, ...] = ()
    trace_value: float | None = None
    fill_rows_from_peer: bool = False
    fill_cells_from_peer: bool = False
    interpolate: tuple[str, ...] = field(default_factory=tuple)


SAME_DAY = ReadingPreset(
    name="same_day",
    measures=("tmax", "tmin", "depart", "dew_point", "stn_pressure"),
    missing_tokens=("M",),
    trim_before_missing=False,
)

LAGGED = ReadingPreset(
    name="lagged",
    measures=("tmax", "tmin", "tavg", "dew_point", "wet_bulb", "precip_total", "depart"),
    missing_tokens=("M",),
    trim_before_missing=True,
    trace_columns=("precip_total",),
    trace_value=0.001,
    fill_rows_from_peer=True,
    fill_cells_from_peer=True,
)

CENTERED = ReadingPreset(
    name="centered",
    measures=NUMERIC_MEASURES,
    missing_tokens=("M", "-"),
    trim_before_missing=True,
    trace_columns=("precip_total", "snow_fall"),
    trace_value=0.005,
    fill_cells_from_peer=True,
    interpolate=tuple(m for m in NUMERIC_MEASURES if m not in ("precip_total", "snow_fall")),
)


# Day offsets of each preset's weather window (reading day minus sample day).
LAGGED_OFFSETS = tuple(range(-1, -8, -1))
CENTERED_OFFSETS = tuple(range(-7, 8))

# Observation columns the centered model uses, before the station and the weather window.
CENTERED_OBSERVATION_FEATURES = (
    "species_code", "trap_code", "latitude", "longitude", "address_accuracy", "num_mosquitos",
    "year", "month", "day", "day_of_year", "week",
)

# Largest small side that a join broadcasts, in rows, after counting it.
MAX_BROADCAST_ROWS = 2_000_000
