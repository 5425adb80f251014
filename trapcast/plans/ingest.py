"""Ingest jobs: validate samples once each, quarantine bad records, write clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.config import LAB_SPECIES, SPECIES_BITS
from trapcast.operators.published import publish
from trapcast.session import new_run_id, run_folder, write_table
from trapcast.sources import tables


def catch_problem() -> Column:
    """Why a catch record is bad, or null: species, position, pool size or label."""
    return (
        F.when(~F.col("species").isin(*LAB_SPECIES) | F.col("species").isNull(), F.lit("species"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("position"))
        .when(~F.col("num_mosquitos").between(1, 50) | F.col("num_mosquitos").isNull(), F.lit("num_mosquitos"))
        .when(~F.col("virus_present").isin(0, 1) | F.col("virus_present").isNull(), F.lit("virus_present"))
    )


def request_problem() -> Column:
    """Why a score request is bad, or null: species or position."""
    return (
        F.when(~F.col("species").isin(*SPECIES_BITS) | F.col("species").isNull(), F.lit("species"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("position"))
    )


def catches_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct catch records validated; the good ones written partitioned by sample year.

    Each run writes to new folders and publishes them as ``catches_clean`` and ``catches_quarantine`` when
    both are complete, so a rerun after a stop replaces them whole.
    """
    raw = tables.read_table(spark, base_dir, tables.TRAP_CATCHES)
    columns = raw.columns
    run = new_run_id()
    # Both tables are cut from the distinct records, which are found once.
    records = write_table(raw.dropDuplicates(["sample_id"]).withColumn("_problem", catch_problem()), run_folder(spark, "work/catches_checked", run))
    write_table(records.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "problem"),
                run_folder(spark, "catches_quarantine", run))
    good = records.where(F.col("_problem").isNull()).drop("_problem").withColumn("year", F.year("sample_date"))
    written = write_table(good, run_folder(spark, "catches_clean", run), partition_by=["year"])
    publish(spark, {name: run_folder(spark, name, run) for name in ("catches_clean", "catches_quarantine")})
    return written.select(*columns)


def requests_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score requests validated; the good ones written as the table to score."""
    raw = tables.read_table(spark, base_dir, tables.SCORE_REQUESTS)
    columns = raw.columns
    records = raw.withColumn("_problem", request_problem())
    run = new_run_id()
    write_table(records.where(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "problem"),
                run_folder(spark, "requests_quarantine", run))
    written = write_table(records.where(F.col("_problem").isNull()).drop("_problem"),
                          run_folder(spark, "requests_clean", run))
    publish(spark, {name: run_folder(spark, name, run) for name in ("requests_clean", "requests_quarantine")})
    return written.select(*columns)
