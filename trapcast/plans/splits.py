"""Row numbering, seeded orders and exact-size splits of the labelled catches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.config import HOLDOUT_FRACTION, SHUFFLE_SEED, TRAIN_FRACTION
from trapcast.operators.ordering import global_row_number, seeded_positions, split_first
from trapcast.sources import tables


def assign_row_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catch rows numbered 1..n in arrival order (received_at, then sample_id)."""
    c = tables.trap_catches(spark, base_dir).select("sample_id", "received_at")
    return global_row_number(c, ["received_at", "sample_id"], "row_id").select("row_id", "sample_id", "received_at")


def shuffle_seeded(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """A repeatable pseudo-random position 1..n for every catch row."""
    c = tables.trap_catches(spark, base_dir).select("sample_id")
    return seeded_positions(c, seed, ["sample_id"]).select("sample_id", "position")


def split_ordered(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """The first floor(0.8 n) rows of the seeded order train; the rest are held out."""
    c = tables.trap_catches(spark, base_dir).select("sample_id")
    return split_first(c, seed, ["sample_id"], TRAIN_FRACTION, "in_train").select("sample_id", "in_train")


def split_holdout(spark: SparkSession, base_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Exactly ceil(0.33 n) rows held out, chosen by the seeded order, independent of labels."""
    c = tables.trap_catches(spark, base_dir).select("sample_id")
    return split_first(c, seed, ["sample_id"], HOLDOUT_FRACTION, "held_out", round_up=True).select(
        "sample_id", "held_out")
