"""Table readers with explicit schemas, file-order capture and writers.

Every table is read with a fixed schema, never inferred. Where the order of
rows in a file carries meaning (keep-first de-duplication of covariates), the
reader captures it at the scan as ``_file`` and ``_row`` from Parquet's hidden
metadata columns, before any shuffle can disturb it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, S, D, TS, DT, I = (T.LongType(), T.StringType(), T.DoubleType(), T.TimestampNTZType(),
                      T.DateType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": _schema(("meter_id", L), ("site_id", L), ("zeitstempel", TS), ("kwh", S),
                              ("source_file", S), ("line_no", L), ("received_at", TS)),
    "meters": _schema(("meter_id", L), ("site_id", L), ("meter_code", S), ("kind", S),
                      ("installed_on", DT), ("removed_on", DT), ("label", S)),
    "sites": _schema(("site_id", L), ("site_name", S), ("canton", S), ("station_id", L),
                     ("grid_level", I), ("commissioned_on", DT)),
    "transfer_capacity": _schema(("datetime", TS), ("ntc_a", D), ("ntc_b", D), ("ntc_c", D)),
    "renewables": _schema(("datetime", TS), ("solar_mw", D), ("wind_mw", D), ("hydro_mw", D)),
    "temperature": _schema(("station_id", L), ("datetime", TS), ("temp_c", D)),
    "holidays": _schema(("holiday_date", DT), ("holiday_name", S), ("canton", S)),
}

# Hidden columns holding the scan position of a row.
FILE_COL = "_file"
ROW_COL = "_row"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               with_file_order: bool = False) -> DataFrame:
    """Read one project table with its explicit schema.

    ``with_file_order`` adds ``_file`` and ``_row`` (row position in its file).
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if with_file_order:
        df = df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                       F.col("_metadata.row_index").alias(ROW_COL))
    return df


def _text_position():
    """A number that grows from row to row of a text file, also where the file is read in parts.

    It is the first byte of the part plus the rows that its task read before,
    which are fewer than the bytes of a part.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return F.col("_metadata.file_block_start") + in_task


def read_meter_csv(spark: SparkSession, path: str, meter_id: int = 0, site_id: int = 0,
                   value_col: str = "kWh", ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read CSV exports of one meter as rows of ``meter_readings``.

    Line 1 of an export is a title, line 2 the header, and each further line a
    stamp and a value. A malformed stamp becomes null, so that ingest
    quarantines the line. ``line_no`` grows with the lines of a file but may
    skip numbers, and ``received_at`` is when the file was last written, in UTC.
    """
    raw = (spark.read.option("header", True).option("timestampNTZFormat", ts_format)
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
           .schema(_schema(("zeitstempel", TS), ("kwh", S))).csv(path))
    written = F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                 F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    rows = raw.select(F.lit(meter_id).cast("long").alias("meter_id"),
                      F.lit(site_id).cast("long").alias("site_id"), "zeitstempel", "kwh",
                      F.col("_metadata.file_path").alias("source_file"),
                      _text_position().alias("line_no"), written.alias("received_at"))
    return rows.where(F.col("zeitstempel").isNotNull() | ~F.col("kwh").eqNullSafe(value_col))


def read_series_csv(spark: SparkSession, path: str, schema: T.StructType,
                    ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Read a headed CSV with an explicit schema; malformed cells become null.

    ``_file`` and ``_row`` tell the order of the rows, as in ``read_table``.
    """
    df = (spark.read.option("header", True).option("timestampNTZFormat", ts_format)
          .schema(schema).csv(path))
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL), _text_position().alias(ROW_COL))


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Overwrite a table at ``path`` as Parquet (default) or headed CSV."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    return path
