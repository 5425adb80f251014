"""Jobs over trap catches and score requests: projections, encodings and calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import CENTERED_OFFSETS
from trapcast.functions.dates import calendar_columns, iso_year, shift_days, week_arithmetic_day_of_year
from trapcast.functions.species import canonical_trap, known_species, species_bit_columns
from trapcast.operators.layout import dealt_by
from trapcast.session import run_folder, write_table
from trapcast.sources import tables

MODEL_CATCH_COLUMNS = (
    "sample_id", "sample_date", "species", "trap", "latitude", "longitude", "address_accuracy",
    "num_mosquitos", "virus_present",
)


def default_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score requests with the pool size they lack, set to one."""
    req = tables.score_requests(spark, base_dir)
    return req.withColumn("num_mosquitos", F.lit(1).cast("int"))


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the catch columns the models use."""
    return tables.trap_catches(spark, base_dir).select(*MODEL_CATCH_COLUMNS)


def filter_slice(spark: SparkSession, base_dir: str, year: int = 2019) -> DataFrame:
    """Every catch flagged by whether it falls in ``year`` (the held-out slice) or not."""
    c = tables.trap_catches(spark, base_dir)
    return c.select("sample_id", "sample_date", "virus_present",
                    (F.year("sample_date") == F.lit(year)).alias("in_year"))


def positives_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and positives per species and per delivered trap code."""
    c = tables.trap_catches(spark, base_dir)
    kinds = F.explode(F.array(
        F.struct(F.lit("species").alias("kind"), F.col("species").alias("category")),
        F.struct(F.lit("trap").alias("kind"), F.col("trap").alias("category")),
    ))
    return (
        c.select(kinds.alias("k"), "virus_present")
        .groupBy(F.col("k.kind").alias("kind"), F.col("k.category").alias("category"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("virus_present").cast("bigint").alias("positives"))
    )


def partition_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all catches partitioned by sample year; report each year's rows and positives."""
    c = tables.trap_catches(spark, base_dir).withColumn("year", F.year("sample_date"))
    # A task sorts its rows by year to write them, so large tables are dealt out in bounded shares first.
    dealt = dealt_by(c, ("sample_id",), c.count())
    written = write_table(dealt, run_folder(spark, "catches_by_year"), partition_by=["year"])
    return written.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("virus_present").cast("bigint").alias("positives")
    ).select(F.col("year").cast("int").alias("year"), "n_rows", "positives")


def _sample_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        tables.trap_catches(spark, base_dir).select("sample_date")
        .unionByName(tables.score_requests(spark, base_dir).select("sample_date"))
        .distinct()
    )


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar fields of each sampling date, with both day-of-year formulas."""
    d = F.col("sample_date")
    cal = calendar_columns(d)
    return _sample_dates(spark, base_dir).select(
        "sample_date", *[v.alias(k) for k, v in cal.items()],
        week_arithmetic_day_of_year(d).alias("day_of_year_iso"),
    )


def shift_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sampling date shifted by every offset from -7 to +7 days."""
    offsets = F.explode(F.array(*[F.lit(o) for o in CENTERED_OFFSETS])).alias("offset")
    dates = _sample_dates(spark, base_dir).select("sample_date", offsets)
    return dates.select("sample_date", "offset", shift_days("sample_date", F.col("offset")).alias("shifted"))


def multi_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each species name with its six indicator bits; an unknown name fails the job."""
    species = (
        tables.trap_catches(spark, base_dir).select("species")
        .unionByName(tables.score_requests(spark, base_dir).select("species"))
        .distinct()
    )
    return known_species(species).select("species", *species_bit_columns("species"))


def canonicalize_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered trap code with its canonical code."""
    traps = (
        tables.trap_catches(spark, base_dir).select("trap")
        .unionByName(tables.score_requests(spark, base_dir).select("trap"))
        .distinct()
    )
    return traps.select("trap", canonical_trap("trap").alias("canonical"))


def count_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weight per started ten mosquitoes in the pool (one without a count)."""
    c = tables.trap_catches(spark, base_dir).dropDuplicates(["sample_id"])
    n = F.col("num_mosquitos")
    weight = F.when(n.isNull(), F.lit(1)).otherwise(F.ceil(n / F.lit(10.0))).cast("int")
    return c.select("sample_id", "num_mosquitos", weight.alias("weight"))


def union_ordered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catches and requests stacked into one observation table in date order, repeats kept."""
    cols = ("sample_date", "species", "trap", "latitude", "longitude")
    catches = tables.trap_catches(spark, base_dir).select(
        F.lit("catch").alias("source"), F.col("sample_id").alias("row_key"), *cols)
    requests = tables.score_requests(spark, base_dir).select(
        F.lit("request").alias("source"), F.col("id").alias("row_key"), *cols)
    return catches.unionByName(requests).orderBy("sample_date", "source", "row_key")


def weekly_positivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive share of tested pools per ISO year and week, each record counted once."""
    c = tables.trap_catches(spark, base_dir).dropDuplicates(["sample_id"])
    d = F.col("sample_date")
    return (
        c.groupBy(iso_year(d).alias("iso_year"), F.weekofyear(d).alias("iso_week"))
        .agg(
            F.count(F.lit(1)).alias("n_pools"),
            F.sum("virus_present").cast("bigint").alias("positives"),
            F.sum("num_mosquitos").cast("bigint").alias("mosquitoes"),
        )
        .select("iso_year", "iso_week", "n_pools", "positives",
                (F.col("positives") / F.col("n_pools")).alias("rate"), "mosquitoes")
    )


def approx_distinct_traps_by_year(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct canonical traps sampled per year, catches and requests together.

    HyperLogLog++ sketches merge map-side, so the state per year is a few kilobytes however
    many rows a year holds; ``rsd`` is the relative standard deviation of the estimate.
    """
    traps = (
        tables.trap_catches(spark, base_dir).select("sample_date", "trap")
        .unionByName(tables.score_requests(spark, base_dir).select("sample_date", "trap"))
    )
    return traps.groupBy(F.year("sample_date").alias("year")).agg(
        F.approx_count_distinct(canonical_trap("trap"), rsd).alias("n_traps")
    )


def catches_combine(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record for each date, species and trap, from the pools a large collection was split into.

    Repeated pools count once. The position is that of the first pool which has one.
    """
    pools = tables.trap_catches(spark, base_dir).dropDuplicates(["sample_id"])
    place = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.struct("sample_id", "latitude", "longitude"))
    return (
        pools.groupBy("sample_date", "species", "trap")
        .agg(
            F.count(F.lit(1)).alias("n_pools"),
            F.sum("num_mosquitos").cast("bigint").alias("num_mosquitos"),
            F.max("virus_present").cast("int").alias("virus_present"),
            F.min(place).alias("place"),
        )
        .select("sample_date", "species", "trap", "n_pools", "num_mosquitos", "virus_present", "place.latitude", "place.longitude")
    )
