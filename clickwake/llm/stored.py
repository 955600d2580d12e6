"""Address Parquet rows by locator, so that jobs shuffle row references instead of full texts.

A ``locator`` is a struct of a row's ``file`` path and its ``row`` index in that file. Unlike an id, it
is always non-null and unique.
"""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickwake.scratch import materialize_with_metric, new_table_path

LOCATOR_TYPE = "struct<file: string, row: bigint>"

# Row sets are joined as bitmaps of 4,096 rows. Each takes at most 1 KB, excluding the file name.
_MOST_BITMAPS_BROADCAST = 50_000


def locator(df: DataFrame) -> Column:
    """Return the locator column for a batch or streaming DataFrame read directly from Parquet files."""
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


@dataclass(frozen=True)
class StoredRows:
    """A Parquet file or a directory of immutable Parquet files."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame) -> "StoredRows":
        """Reuse the source files if ``df`` is a plain Parquet scan, otherwise write it to the shared scratch directory."""
        spark = df.sparkSession
        for file in map(unquote, df.inputFiles()[:1]):
            # Spark compares paths literally, so try each form of the URI scheme.
            for path_variant in dict.fromkeys(
                file.replace("file://", scheme) for scheme in ("file://", "file:", "")
            ):
                for path in (path_variant, path_variant.rpartition("/")[0]):
                    if df.sameSemantics(
                        spark.read.schema(df.schema).parquet(_escape_glob(path))
                    ):
                        return cls(spark, path, df.schema)
        path = new_table_path(spark)
        df.write.parquet(path)
        return cls(spark, path, df.schema)

    def read(self, *files: str) -> DataFrame:
        """Read the given files (default: all), returning each row's ``locator`` and its columns in a ``content`` struct."""
        paths = [_escape_glob(unquote(file)) for file in files] or [self.path]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(locator(df).alias("locator"), F.struct("*").alias("content"))

    def fetch(self, locators: DataFrame) -> DataFrame:
        """Return the row at each distinct locator, reading only the files that contain those rows."""
        bitmaps, num_bitmaps = _build_row_bitmaps(locators)
        if not num_bitmaps:
            return self.read().limit(0)
        files = bitmaps.select("file").distinct().collect()
        return _filter_by_bitmaps(
            self.read(*(row.file for row in files)), bitmaps, num_bitmaps, marked=True
        )

    def without(self, locators: DataFrame) -> DataFrame:
        """Return all rows except those at the given locators, with their original columns."""
        return _filter_by_bitmaps(
            self.read(), *_build_row_bitmaps(locators), marked=False
        ).select("content.*")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _build_row_bitmaps(locators: DataFrame) -> tuple[DataFrame, int]:
    """Encode locators as bitmaps and return the materialized bitmaps and their count."""
    bit_expr = "shiftleft(1L, int(locator.row % 64)) AS bit"
    by_word = locators.selectExpr(
        "locator.file", "locator.row DIV 64 AS word", bit_expr
    ).groupBy("file", "word")
    by_block = by_word.agg(F.bit_or("bit").alias("bits")).groupBy(
        "file", F.expr("word DIV 64").alias("block")
    )
    bitmaps = by_block.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap")
    )
    return materialize_with_metric(bitmaps, F.count("*"))


def _filter_by_bitmaps(
    df: DataFrame, bitmaps: DataFrame, num_bitmaps: int, marked: bool
) -> DataFrame:
    """Keep the rows whose bit is set if ``marked`` is true, or unset otherwise.

    The bitmaps are broadcast if they cover up to about 200 million rows.
    """
    bitmaps = (
        F.broadcast(bitmaps)
        if num_bitmaps <= _MOST_BITMAPS_BROADCAST
        else bitmaps.hint("shuffle_hash")
    )
    keyed_df = df.selectExpr("*", "locator.file", "locator.row DIV 4096 AS block")
    is_marked = F.expr(
        "getbit(bitmap[locator.row DIV 64], int(locator.row % 64)) <=> 1"
    )
    return (
        keyed_df.join(bitmaps, ["file", "block"], "left")
        .filter(is_marked == marked)
        .select(*df.columns)
    )
