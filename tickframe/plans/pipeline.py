"""The data job: feed records -> book events -> cleaned -> labelled -> features.

Each stage is written as Parquet under one run folder in the shared stage
folder and read back before the next stage starts.  That bounds every plan to
one stage's work, lets a lost executor recompute from the last written stage,
and gives each stage its own report.  A job that was stopped and starts again in the
same folder takes finished stages, and finished days of book events, as they are.
"""

from __future__ import annotations

import inspect
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe import schema
from tickframe.functions import features as feature_formulas
from tickframe.functions.features import LOOKBACK_ROWS, feature_table
from tickframe.operators import book, labels, ordered, sampling
from tickframe.operators.book import (NS_PER_DAY, drop_crossed, feed_to_events, is_crossed, spread_bounds,
                                      trim_spread, utc_day)
from tickframe.operators.labels import label_snapshots
from tickframe.operators.ordered import DEFAULT_CHUNK_ROWS
from tickframe.schema import EVENT_COLUMNS, FEATURE_TABLE_COLUMNS, LABELS, SNAPSHOT_COLUMNS
from tickframe.sources.ingest import ingest_report
from tickframe.sources.manifest import write_feature_manifest
from tickframe.sources.tables import new_run_dir, stage_exists, write_stage


@dataclass
class Stages:
    """Where one run of the data job keeps its stages and reports."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def stage_code() -> str:
    """The source of everything that shapes a stage's rows; a change makes stored stages stale."""
    return "".join(inspect.getsource(m) for m in (
        schema, book, sampling, labels, ordered, feature_formulas, sys.modules[__name__]))


def new_stages(spark: SparkSession, job: str) -> Stages:
    return Stages(new_run_dir(spark, job))


def materialize(spark: SparkSession, df: DataFrame, path: str,
                partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a stage, unless that stage is finished, and return the stage read back.

    Partitioned rows are spread by ranges of ``partition_by`` and ``cluster_by``, so
    several tasks share a busy folder.  They are sorted the same way, so readers that
    filter on those columns skip row groups by their min/max statistics.
    """
    if stage_exists(spark, path):
        return spark.read.parquet(path)
    if partition_by:
        keys = [*partition_by, *(cluster_by or [])]
        df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    write_stage(df, path, partition_by)
    return spark.read.parquet(path)


def events_job(spark: SparkSession, feed: DataFrame, feed_files: DataFrame | None,
               stages: Stages, rtype: str = "mbp-10",
               instrument_ids: Sequence[int] | None = None, days_at_once: int = 32) -> DataFrame:
    """Extract book events from decoded feed records.

    Events are written in UTC-date folders, ``days_at_once`` calendar days in one go.  A
    re-run after a stop skips the days that are finished and replaces the others whole, so
    it never adds a row twice.  Inside a
    date, rows are clustered by instrument and time: a reader of one
    instrument skips other instruments' row groups, and thin instruments do
    not each leave a tiny file per day.  The per-file ingest report is
    written beside them.
    """
    events = feed_to_events(feed, rtype, instrument_ids).withColumn("day", utc_day())
    span = NS_PER_DAY * days_at_once
    batch = F.expr(f"(ts_ns - pmod(ts_ns, {span})) div {span}")
    found = [r[0] for r in feed.select(batch.alias("b")).distinct().orderBy("b").collect()]
    for b in found:
        part = events.filter((F.col("ts_ns") >= b * span) & (F.col("ts_ns") < (b + 1) * span))
        materialize(spark, part, stages.path(f"events/from-day-{b * days_at_once}"), ["day"],
                    ["instrument_id", "ts_ns", "seq"])
    if feed_files is not None:
        materialize(spark, ingest_report(feed_files, feed, rtype), stages.path("ingest_report"))
    if not found:
        return events.select(*EVENT_COLUMNS)
    files = spark.read.schema(events.select(*EVENT_COLUMNS).schema).option("recursiveFileLookup", True)
    return files.parquet(*[stages.path(f"events/from-day-{b * days_at_once}") for b in found])


def clean_report(events: DataFrame, bounds: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per instrument: rows in, crossed or locked, trimmed, kept."""
    seen = events.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_crossed()).alias("n_crossed"))
    kept = cleaned.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n_kept"))
    return (seen.join(kept, "instrument_id", "left").join(bounds, "instrument_id", "left")
            .select("instrument_id", "n", "n_crossed",
                    (F.col("n") - F.col("n_crossed") - F.coalesce("n_kept", F.lit(0)))
                    .alias("n_trimmed"),
                    F.coalesce("n_kept", F.lit(0)).alias("n_kept"), "lo", "hi"))


def clean_job(spark: SparkSession, events: DataFrame, stages: Stages,
              bounds: DataFrame | None = None) -> DataFrame:
    """Drop crossed and locked books, trim spreads to per-instrument bounds.

    Writes the cleaned stage and a report of crossed, trimmed and kept rows.
    """
    uncrossed = drop_crossed(events)
    if bounds is None:
        bounds = materialize(spark, spread_bounds(uncrossed), stages.path("spread_bounds"))
    cleaned = materialize(spark, trim_spread(uncrossed, bounds).select(*EVENT_COLUMNS),
                          stages.path("cleaned"))
    materialize(spark, clean_report(events, bounds, cleaned), stages.path("clean_report"))
    return cleaned


def label_job(spark: SparkSession, cleaned: DataFrame, instruments: DataFrame, stages: Stages,
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Sample on the 50 ms clock and label; writes the labelled stage.

    The sampled series is written with every row, labelled or not, so label
    counts before and after the tail drop are both kept (``label_counts``).
    """
    sampled = materialize(
        spark, label_snapshots(cleaned, instruments, chunk_rows=chunk_rows, keep_incomplete=True),
        stages.path("sampled"))
    labelled = materialize(spark, sampled.dropna(subset=LABELS).select(*SNAPSHOT_COLUMNS),
                           stages.path("labelled"))
    counts = sampled.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        *[F.count(c).alias(f"n_valid_{c}") for c in LABELS])
    materialize(spark, counts.join(labelled.groupBy("instrument_id").agg(
        F.count(F.lit(1)).alias("n_labelled")), "instrument_id", "left"),
        stages.path("label_counts"))
    return labelled


def feature_job(spark: SparkSession, labelled: DataFrame, instruments: DataFrame,
                stages: Stages, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Build the feature table; writes it, the manifest and the warm-up loss."""
    features = materialize(spark, feature_table(labelled, instruments, chunk_rows),
                           stages.path("features"))
    write_feature_manifest(spark, stages.path("feature_manifest"))
    lost = (labelled.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n_labelled"))
            .join(features.groupBy("instrument_id").agg(F.count(F.lit(1)).alias("n_features")),
                  "instrument_id", "left")
            .select("instrument_id", "n_labelled",
                    F.coalesce("n_features", F.lit(0)).alias("n_features"),
                    (F.col("n_labelled") - F.coalesce("n_features", F.lit(0)))
                    .alias("n_warmup_lost"),
                    F.lit(LOOKBACK_ROWS).alias("lookback_rows")))
    materialize(spark, lost, stages.path("warmup_report"))
    return features.select(*FEATURE_TABLE_COLUMNS)


def book_to_features(spark: SparkSession, events: DataFrame, instruments: DataFrame,
                     stages: Stages, until: str = "features") -> DataFrame:
    """Run the stages from book events up to ``until`` (cleaned, labelled, features)."""
    cleaned = clean_job(spark, events, stages)
    if until == "cleaned":
        return cleaned
    labelled = label_job(spark, cleaned, instruments, stages)
    if until == "labelled":
        return labelled
    return feature_job(spark, labelled, instruments, stages)
