"""Archive of scored posts, stored as Snappy-compressed Parquet under ``raw/year=YYYY/month=MM/day=DD``."""

import secrets
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, make_date, split_part

from threadtone import schemas
from threadtone.functions.times import utc_day
from threadtone.sources import storage

PARTITION_FIELDS = ("year", "month", "day")


def partition_date() -> Column:
    """Return a row's partition date. Filtering on it enables partition pruning."""
    return make_date(*(col(name).cast("int") for name in PARTITION_FIELDS))


def partition_path() -> Column:
    """Return a row's partition path relative to the archive root."""
    return format_string("raw/year=%s/month=%s/day=%s", *PARTITION_FIELDS)


@dataclass(frozen=True)
class Archive:
    """Parquet dataset with the given ``schema``, partitioned by the UTC date of ``written_at``."""

    spark: SparkSession
    root: str
    schema: str = schemas.TABLE_SCHEMAS["post_archive"]

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Archive":
        """Open an existing archive with the merged schema of its files, so partition rewrites keep every column."""
        stored_df = spark.read.parquet(f"{root}/raw", mergeSchema=True).drop(
            *PARTITION_FIELDS
        )
        return cls(spark, root, stored_df.schema.toDDL())

    @property
    def path(self) -> str:
        """Base path of the date partitions."""
        return f"{self.root}/raw"

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read all rows or an inclusive date range, with ``year``, ``month`` and ``day`` as zero-padded strings."""
        reader = self.spark.read.schema(
            ", ".join([self.schema, *(f"{name} string" for name in PARTITION_FIELDS)])
        )
        df = (
            reader.parquet(self.path)
            if storage.exists(self.spark, self.path)
            else reader.parquet()
        )
        if start_date:
            df = df.filter(partition_date() >= start_date)
        return df.filter(partition_date() <= end_date) if end_date else df

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to its date partitions, preserving existing data."""
        # A unique attempt ID prevents this write from committing partial output left by a crashed one.
        options = {
            "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
        }
        storage.write_parquet(
            _partition_by_date(df), self.path, "append", PARTITION_FIELDS, **options
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving other partitions untouched.

        Partitions are swapped only after all rows are written, so ``df`` may be read from this archive. Nothing
        is deleted: replaced partitions are kept under ``_swaps/<time>/old`` and can be restored from there.
        """
        swap_dir = f"{self.root}/_swaps/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        storage.write_parquet(
            _partition_by_date(df), f"{swap_dir}/staged", folders=PARTITION_FIELDS
        )
        storage.publish(self.spark, f"{swap_dir}/staged", f"{swap_dir}/new")
        self.finish_swaps()

    def finish_swaps(self) -> None:
        """Swap in all fully written replacement partitions, resuming any swap interrupted by a crash."""
        for name in storage.children(self.spark, f"{self.root}/_swaps"):
            swap_dir = f"{self.root}/_swaps/{name}"
            for partition in self._day_folders(f"{swap_dir}/new"):
                if storage.exists(self.spark, f"{self.path}/{partition}"):
                    storage.publish(
                        self.spark,
                        f"{self.path}/{partition}",
                        f"{swap_dir}/old/{partition}",
                    )
                storage.publish(
                    self.spark,
                    f"{swap_dir}/new/{partition}",
                    f"{self.path}/{partition}",
                )

    def _day_folders(self, root: str) -> list[str]:
        partition_dirs = [""]
        for field in PARTITION_FIELDS:
            partition_dirs = [
                f"{parent}{name}/"
                for parent in partition_dirs
                for name in storage.children(self.spark, f"{root}/{parent}")
                if name.startswith(f"{field}=")
            ]
        return partition_dirs


def _partition_by_date(df: DataFrame) -> DataFrame:
    write_date = utc_day("written_at").cast("string")
    columns = {
        name: split_part(write_date, lit("-"), lit(i))
        for i, name in enumerate(PARTITION_FIELDS, 1)
    }
    # Rebalancing writes one file for a small partition and splits a large one into evenly sized files.
    return df.withColumns(columns).hint("rebalance", *PARTITION_FIELDS)
