"""Ride pickups by hour of day: parse the time text, profile hours, show one hour's points."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnscore.functions.columns import local_time
from txnscore.operators.reports import zero_filled
from txnscore.operators.validate import lowercase_columns
from txnscore.plans.common import PICKUPS
from txnscore.schema import PICKUP_TIME_FORMAT
from txnscore.sources.tables import read_table
from txnscore.workspace import job_dir, path_exists

TIME = "date_time"


class UnparsedTimeError(ValueError):
    """Strict parsing met time text in no accepted form."""


def parse_times(
    df: DataFrame,
    col: str = TIME,
    strict: bool = False,
    formats: Sequence[str] = (PICKUP_TIME_FORMAT,),
) -> DataFrame:
    """Replace ``col`` by its parsed time (no zone), NULL where it does not parse.

    ``formats`` are tried in order and the first that parses wins. With
    ``strict``, non-NULL text that parses in no format is an error naming one
    such value.
    """
    text = F.col(f"`{col}`")
    parsed_value = F.coalesce(*[local_time(text, f) for f in formats])
    parsed = df.withColumn(col, parsed_value)
    if strict:
        bad = (
            df.where(text.isNotNull() & parsed_value.isNull())
            .select(text)
            .limit(1)
            .collect()
        )
        if bad:
            raise UnparsedTimeError(f"cannot parse {col} value {bad[0][0]!r}")
    return parsed


def with_hour(df: DataFrame, col: str = TIME, out: str = "hour") -> DataFrame:
    """Add the hour of day (0 to 23) of a time column, as written."""
    return df.withColumn(out, F.hour(col).cast("int"))


def hour_histogram(df: DataFrame, col: str = TIME) -> DataFrame:
    """Rows per hour of day of a parsed time column: 24 rows, empty hours 0."""
    ts = F.col(f"`{col}`")
    agg = df.where(ts.isNotNull()).groupBy(F.hour(ts).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return zero_filled(agg, "hour", range(24), ["n"])


def at_hour(df: DataFrame, hour: int, col: str = TIME) -> DataFrame:
    """Rows whose parsed time falls in ``hour`` of the day, on any date."""
    if not 0 <= hour <= 23:
        raise ValueError(f"hour must be 0 to 23, not {hour}")
    return df.where(F.hour(F.col(f"`{col}`")) == hour)


def pickups(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, PICKUPS)


def parsed_pickups(spark: SparkSession, source: str) -> DataFrame:
    """Pickups with lower-case names and parsed times."""
    return parse_times(lowercase_columns(pickups(spark, source)))


@dataclass
class HourlyActivity:
    """The hourly profile, the rows of the chosen hour and the unparsed times."""

    histogram: DataFrame
    at_hour: DataFrame
    unparsed: DataFrame


def hourly_activity(df: DataFrame, hour: int = 17, col: str = TIME) -> HourlyActivity:
    """Lower-case names, parse times, and profile the whole table by hour of day.

    ``col`` names the time text after lower-casing. Non-NULL time text that
    does not parse is set aside with its count.
    """
    named = lowercase_columns(df)
    parsed = parse_times(named, col)
    raw = named.select(F.col(f"`{col}`").alias("text"), local_time(F.col(f"`{col}`")).alias("_t"))
    unparsed = (
        raw.where(F.col("text").isNotNull() & F.col("_t").isNull())
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return HourlyActivity(hour_histogram(parsed, col), at_hour(parsed, hour, col), unparsed)


def lowercase_pickup_columns(spark: SparkSession, source: str) -> DataFrame:
    return lowercase_columns(pickups(spark, source))


def parse_pickup_times(spark: SparkSession, source: str) -> DataFrame:
    return parse_times(pickups(spark, source))


def pickup_hour_of_day(spark: SparkSession, source: str) -> DataFrame:
    return with_hour(parse_pickup_times(spark, source))


def profile_hours_to(df: DataFrame, folder: str, hour: int = 17, col: str = TIME) -> HourlyActivity:
    """Profile a pickup table by hour of day in one pass, writing under ``folder``.

    One scan writes the rows of ``hour`` (``at_hour``, time parsed) and the
    rows whose time text does not parse (``set_aside``) as one partitioned
    output, while the 24 hourly counts are observed on the way. The unparsed
    text is then counted from the set-aside rows alone (``unparsed``).
    """
    if not 0 <= hour <= 23:
        raise ValueError(f"hour must be 0 to 23, not {hour}")
    spark = df.sparkSession
    named = lowercase_columns(df)
    text = F.col(f"`{col}`")
    tagged = named.withColumn("_t", local_time(text))
    hour_of = F.hour("_t")
    seen = Observation("hours")
    watched = tagged.observe(seen, *[F.count_if(hour_of == h).alias(f"h{h}") for h in range(24)])
    part = F.when(hour_of == hour, "at_hour").when(text.isNotNull() & F.col("_t").isNull(), "set_aside")
    rows = f"{folder}/rows"
    watched.withColumn("_part", part).where(F.col("_part").isNotNull()).write.mode(
        "overwrite"
    ).partitionBy("_part").parquet(rows)
    counts = seen.get
    histogram = spark.createDataFrame(
        [(h, int(counts[f"h{h}"])) for h in range(24)], "hour INT, n BIGINT"
    )

    def part_rows(name: str) -> DataFrame:
        path = f"{rows}/_part={name}"
        return spark.read.schema(tagged.schema).parquet(path) if path_exists(spark, path) else tagged.limit(0)

    at_hour_rows = part_rows("at_hour").withColumn(col, F.col("_t")).drop("_t")
    unparsed = part_rows("set_aside").groupBy(text.alias("text")).agg(F.count(F.lit(1)).alias("n"))
    unparsed.write.mode("overwrite").parquet(f"{folder}/unparsed")
    return HourlyActivity(histogram, at_hour_rows, spark.read.parquet(f"{folder}/unparsed"))


def hourly_pickup_activity(spark: SparkSession, source: str, hour: int = 17) -> DataFrame:
    """Pickups per hour of day over the whole table: 24 rows.

    Also writes, under the job's folder, the pickups of ``hour`` (the points a
    map of that hour shows) and the unparsed time text with its count.
    """
    folder = job_dir(spark, "hourly_pickups", source)
    return profile_hours_to(pickups(spark, source), folder, hour).histogram


def pickups_at_hour(spark: SparkSession, source: str, hour: int = 17) -> DataFrame:
    """The pickups of one hour of day, across all dates."""
    return hourly_activity(pickups(spark, source), hour).at_hour


def pickup_grid_at_hour(spark: SparkSession, source: str, hour: int = 17) -> DataFrame:
    """Pickups of one hour counted on 0.01-degree cells."""
    rows = pickups_at_hour(spark, source, hour).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = rows.select(
        F.floor(F.col("lat") * 100).cast("bigint").alias("lat_cell"),
        F.floor(F.col("lon") * 100).cast("bigint").alias("lon_cell"),
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("n"))


def pickup_date_hour_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pickups per calendar date and hour of day, for dates and hours with rows."""
    df = parsed_pickups(spark, source).where(F.col(TIME).isNotNull())
    return df.groupBy(
        F.to_date(TIME).alias("pickup_date"), F.hour(TIME).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))


def pickups_by_base_and_hour(spark: SparkSession, source: str) -> DataFrame:
    """Pickups per dispatch base (as stored, NULL as one group) and hour of day."""
    df = parse_pickup_times(spark, source).where(F.col(TIME).isNotNull())
    return df.groupBy("base", F.hour(TIME).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


# Reference SQL (DuckDB), over a view named ``pickups``. Times parse only in the
# M/d/yyyy H:mm:ss form, after trimming white space.
PARSED_PICKUPS_SQL = r"""
SELECT CASE WHEN regexp_full_match(date_time, '\s*\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}\s*')
            THEN try_strptime(regexp_replace(date_time, '^\s+|\s+$', '', 'g'), '%m/%d/%Y %H:%M:%S')
       END AS date_time,
       lat, lon, base
FROM pickups
"""

LOWERCASE_PICKUP_COLUMNS_SQL = "SELECT date_time, lat, lon, base FROM pickups"

PARSE_PICKUP_TIMES_SQL = PARSED_PICKUPS_SQL

PICKUP_HOUR_OF_DAY_SQL = (
    "SELECT *, CAST(hour(date_time) AS INTEGER) AS hour FROM (" + PARSED_PICKUPS_SQL + ")"
)

PICKUPS_AT_HOUR_SQL = "SELECT * FROM (" + PARSED_PICKUPS_SQL + ") WHERE hour(date_time) = 17"

HOURLY_PICKUP_ACTIVITY_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
a AS (SELECT CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS n
      FROM (""" + PARSED_PICKUPS_SQL + """) WHERE date_time IS NOT NULL GROUP BY 1)
SELECT h.hour, coalesce(a.n, 0) AS n FROM h LEFT JOIN a USING (hour)
"""

PICKUP_GRID_AT_HOUR_SQL = """
SELECT CAST(floor(lat * 100) AS BIGINT) AS lat_cell, CAST(floor(lon * 100) AS BIGINT) AS lon_cell,
       count(*) AS n
FROM (""" + PICKUPS_AT_HOUR_SQL + """)
WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2
"""

PICKUP_DATE_HOUR_MATRIX_SQL = """
SELECT CAST(date_time AS DATE) AS pickup_date, CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS n
FROM (""" + PARSED_PICKUPS_SQL + """)
WHERE date_time IS NOT NULL
GROUP BY 1, 2
"""

PICKUPS_BY_BASE_AND_HOUR_SQL = """
SELECT base, CAST(hour(date_time) AS INTEGER) AS hour, count(*) AS n
FROM (""" + PARSED_PICKUPS_SQL + """)
WHERE date_time IS NOT NULL
GROUP BY 1, 2
"""
