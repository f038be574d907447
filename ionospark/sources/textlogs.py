"""Parsers for line-oriented text exports, as tables of (file, line_no, line).

* ISMR: the per-minute index files of a co-located commercial receiver, 62
  comma-separated fields without a header; time is GPS week and second of
  week at the **end** of the minute.
* Measurement exports: long-format CSV, two header lines, then one line per
  epoch, satellite and signal.

Both are plain projections over ``split`` (no Python), so they scale with the
scan. ``read_lines`` turns text files into the (file, line_no, line) shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.gnss import ismr_prn
from ..functions.timefn import week_micros


def field(parts: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split line as trimmed text, null when absent."""
    return F.trim(F.try_element_at(parts, F.lit(i + 1)))


def number(parts: Column, i: int) -> Column:
    """Field ``i`` as a double; empty, missing, non-numeric and NaN give null."""
    v = field(parts, i).try_cast("double")
    return F.when(~F.isnan(v), v)


def gps_micros(week: Column, seconds: Column) -> Column:
    return week_micros(week.try_cast("long"), F.round(seconds * F.lit(1e6)).try_cast("long"))


def s4_without_noise(total: Column, correction: Column) -> Column:
    """sqrt(total² - correction²), 0 when negative, null when an input is null."""
    d = total * total - correction * correction
    return F.when(d < 0, F.lit(0.0)).otherwise(F.sqrt(d))


def station_of_file(file: Column) -> Column:
    """Leading capital letters of the file's base name (the station code)."""
    base = F.regexp_extract(file, r"([^/]*)$", 1)
    code = F.regexp_extract(base, r"^([A-Z]+)", 1)
    return F.when(code != "", code)


def read_ismr(lines: DataFrame) -> DataFrame:
    """Typed ISMR rows; lines whose first three fields are not numbers are dropped.

    ``minbin`` is the minute start (the stamp minus 60 s), ``prn`` the label of
    the receiver's satellite number (null outside all ranges, row kept).
    """
    p = F.split(F.col("line"), ",")
    parsed = lines.select("file", "line_no", p.alias("_f"))
    f = F.col("_f")
    ok = number(f, 0).isNotNull() & number(f, 1).isNotNull() & number(f, 2).isNotNull()
    return parsed.filter(ok).select(
        "file", "line_no",
        F.timestamp_micros(gps_micros(number(f, 0), number(f, 1)) - F.lit(60_000_000)).alias("minbin"),
        ismr_prn(number(f, 2).try_cast("int")).alias("prn"),
        number(f, 2).try_cast("int").alias("svid"),
        number(f, 5).alias("elevation"),
        number(f, 4).alias("azimuth"),
        number(f, 13).alias("phi60_1"),
        number(f, 38).alias("phi60_2"),
        number(f, 7).alias("total_s4_1"),
        s4_without_noise(number(f, 7), number(f, 8)).alias("s4_1"),
        s4_without_noise(number(f, 32), number(f, 33)).alias("s4_2"),
        s4_without_noise(number(f, 46), number(f, 47)).alias("s4_3"),
        (number(f, 0).isNotNull() & number(f, 1).isNotNull() & number(f, 2).isNotNull()
         & number(f, 3).isNotNull() & number(f, 4).isNotNull() & number(f, 5).isNotNull()
         & number(f, 7).isNotNull() & number(f, 8).isNotNull() & number(f, 13).isNotNull()).alias("complete"),
        station_of_file(F.col("file")).alias("station"),
    )


def satellite_numbers(lines: DataFrame) -> DataFrame:
    """The distinct satellite numbers (``svid``) of all ISMR lines that have one, complete or not."""
    svid = number(F.split(F.col("line"), ","), 2).try_cast("int")
    return lines.select(svid.alias("svid")).filter(F.col("svid").isNotNull()).distinct()


def read_measurements(lines: DataFrame) -> DataFrame:
    """Typed measurement rows: time, satellite, signal, range, phase and SNR.

    The two header lines of each file (line_no 0 and 1) and lines whose first
    field is not a number are dropped.
    """
    p = F.split(F.col("line"), ",")
    parsed = lines.filter(F.col("line_no") >= 2).select("file", "line_no", "line", p.alias("_f"))
    f = F.col("_f")
    return parsed.filter(number(f, 0).isNotNull()).select(
        "file", "line_no", "line",
        F.timestamp_micros(gps_micros(number(f, 1), number(f, 0))).alias("datetime"),
        F.try_element_at(f, F.lit(3)).alias("svid"),
        F.try_element_at(f, F.lit(4)).alias("sig"),
        number(f, 5).alias("pr"),
        number(f, 6).alias("phase"),
        number(f, 8).alias("snr"),
    )


def read_lines(spark, path: str) -> DataFrame:
    """(file, line_no, line) from text files; line numbers come from each file's own order.

    Files are read whole per task (``wholetext``), which keeps line numbers
    exact; export files are small (minutes to hours of one receiver).
    """
    whole = spark.read.option("wholetext", "true").text(path).withColumn("file", F.input_file_name())
    return whole.select("file", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("line_no", "line"))
