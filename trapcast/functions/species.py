"""Species indicator bits and canonical trap codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.config import SATELLITE_SUFFIX, SPECIES_BIT_COLUMNS, SPECIES_BITS, TRAP_ALIASES
from trapcast.functions.cells import require


def _species_map() -> Column:
    entries = []
    for name, bits in SPECIES_BITS.items():
        entries.append(F.lit(name))
        entries.append(F.array(*[F.lit(float(b)) for b in bits]))
    return F.create_map(*entries)


def species_bits(species: str | Column, strict: bool = True) -> Column:
    """Array of the six indicator doubles; an unknown name fails the job when ``strict``."""
    s = F.col(species) if isinstance(species, str) else species
    bits = F.try_element_at(_species_map(), s)
    if not strict:
        return bits
    return F.coalesce(
        bits,
        F.raise_error(F.concat(F.lit("unknown species: '"), F.coalesce(s, F.lit("NULL")), F.lit("'"))),
    )


def known_species(df: DataFrame, species: str = "species") -> DataFrame:
    """``df``, or a job failure for a species without indicator bits, whatever columns are read."""
    return require(df, {species: species_bits(species, strict=False).isNull()})


def species_bit_columns(species: str | Column, strict: bool = True) -> list[Column]:
    """The six indicator columns named ``sp_restuans`` ... ``sp_tarsalis``."""
    arr = species_bits(species, strict)
    return [arr.getItem(i).alias(name) for i, name in enumerate(SPECIES_BIT_COLUMNS)]


def canonical_trap(trap: str | Column) -> Column:
    """Remove one trailing A, B or C, then apply the trap aliases (T234 becomes T235)."""
    t = F.col(trap) if isinstance(trap, str) else trap
    stripped = F.regexp_replace(t, SATELLITE_SUFFIX, "")
    out = stripped
    for old, new in TRAP_ALIASES.items():
        out = F.when(stripped == old, F.lit(new)).otherwise(out)
    return out
