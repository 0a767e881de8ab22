"""Ingest readings from directory listings and downloaded archives. These jobs download nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, when

from roadpulse.domain import DEFAULT_YEAR
from roadpulse.functions.paths import parse_archive_url_date, is_archive_url
from roadpulse.operators.distribution import repartition_small_scan
from roadpulse.plans import views
from roadpulse.sources import archives, listings
from roadpulse.sources.sinks import export_csv, read_exported_csv, write_parquet
from roadpulse.sources.storage import resolve_output_folder
from roadpulse.sources.tables import InputSource, read_table


def listed_links(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the occurrences of each URL linked from the table cells of the directory pages.

    The manifest is a subset of these links, so this also shows the URLs that it excludes.
    """
    links = listings.extract_cell_links(_read_listing_pages(spark, data))
    return links.groupBy("url").agg(count("*").alias("mentions"))


def archive_manifest(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """List the daily archive URLs for ``year`` found in the stored directory pages.

    The list is written to the single-column CSV ``manifest`` for a downloader, then read back.
    """
    target = resolve_output_folder(spark, output, "archive_manifest") / "manifest"
    export_csv(
        listings.build_manifest(_read_listing_pages(spark, data), year).select("url"),
        target,
    )
    manifest = read_exported_csv(target, "url string")
    return manifest.withColumn("archive_date", parse_archive_url_date(col("url")))


def pending_downloads(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    *,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """List the archives for ``year`` that are missing or unreadable and need to be downloaded.

    Writes them to ``pending`` and their URLs to the single-column CSV ``manifest``. Integrity is
    checked map-side, so the join with the listings shuffles URLs rather than archive contents.
    """
    output_folder = resolve_output_folder(spark, output, "pending_downloads")
    year_archives = views.read_file_table(spark, data, "daily_archives").filter(
        is_archive_url(col("url"), year)
    )
    integrity = (
        archives.check_archive_integrity(year_archives)
        .groupBy("url")
        .agg(bool_or("sound").alias("sound"))
    )
    status = when(col("sound").isNull(), "missing").otherwise(archives.UNREADABLE)
    pending = (
        listings.build_manifest(_read_listing_pages(spark, data), year)
        .join(integrity, "url", "left")
        .filter(~col("sound").eqNullSafe(True))
        .select("url", "archive_date", status.alias("status"))
    )
    saved_pending = write_parquet(pending, output_folder / "pending")
    export_csv(saved_pending.select("url"), output_folder / "manifest")
    return saved_pending


def archive_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report whether each downloaded archive is usable, with its member and malformed line counts."""
    return archives.summarize_archives(
        views.read_file_table(spark, data, "daily_archives")
    )


def ingest_archives(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Load downloaded archives into a single readings table.

    Readings are written to ``landed/outcome=accepted``, partitioned by archive year and month.
    Malformed lines and unusable archives go to ``landed/outcome=quarantined`` with their path.
    A single write overwrites both, so an interrupted job is safe to rerun.
    """
    target = resolve_output_folder(spark, output, "ingest_archives") / "landed"
    landing_rows = archives.build_landing_rows(
        views.read_file_table(spark, data, "daily_archives")
    )
    return archives.select_accepted_readings(
        write_parquet(landing_rows, target, archives.LANDING_PARTITION_COLUMNS)
    )


def _read_listing_pages(spark: SparkSession, data: InputSource) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data, "listing_pages"), "url", "html"
    )
