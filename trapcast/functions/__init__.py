"""Column expressions: built-in Spark functions only, so they stay inside generated code."""

from trapcast.functions import cells, dates, scoring, spatial, species

__all__ = ["cells", "dates", "scoring", "spatial", "species"]
