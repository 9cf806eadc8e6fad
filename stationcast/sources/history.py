"""Parse raw history lines into typed readings and quarantine the rest.

A history file is tab-separated with nine positional fields: year, month, day,
station, rain, humidity, maximum and minimum temperature, pressure. Fields after
the ninth are ignored. Every landed line is one row of the lines table
(file_name, line_no, line, landed_at).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.dates import date_from_parts, date_from_text_parts, integer_text_value
from stationcast.functions.measures import row_mean
from stationcast.functions.text import (
    clean_numeric,
    decimal_value,
    field,
    finite,
    is_blank,
    parse_measure,
    split_tabs,
    strip_trailing_cr,
    trim_space,
    validate_numeric_text,
)

# Positions (1-based) of the measure fields of a history line.
RAW_MEASURE_FIELDS = {"rain": 5, "humidity": 6, "tmax": 7, "tmin": 8, "pressure": 9}

# A line whose first nine fields, but for the station, are numbers that need no cleaning before they are read.
PLAIN_LINE = r"^(?:[0-9]{1,9}\t){3}[^\t]*(?:\t-?[0-9]{1,15}(?:\.[0-9]{1,15})?){5}(?:\t|\z)"

LINE_COLUMNS = ("file_name", "line_no", "line", "landed_at")
READING_COLUMNS = (
    "date",
    "station",
    "pressure",
    "humidity",
    "temp",
    "rain",
    "file_name",
    "line_no",
    "landed_at",
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed lines table stored as Parquet at ``path``.

    Parsing is the most expensive per-row step, so a table that arrives in fewer
    splits than the session has cores is spread by a hash of (file_name,
    line_no) first; a large table already has enough splits and is left as is.
    """
    lines = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores, "file_name", "line_no")
    return lines


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """History files as delivered (tab-separated text) in the lines table's shape.

    ``file_name`` is the file's path. Text files carry no line numbers or landing
    times once split across tasks, so ``line_no`` and ``landed_at`` are null.
    """
    return spark.read.text(path).select(
        F.input_file_name().alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )


def read_observations(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Typed readings from history files in their delivered text form.

    Lines that are not readings are dropped; with ``strict`` the presence of any
    such line raises instead (one extra pass counting them).
    """
    lines = read_text_files(spark, path)
    if strict:
        bad = rejected_lines(lines).limit(1).collect()
        if bad:
            raise ValueError(f"history line is not a reading ({bad[0]['reason']}): {bad[0]['line']!r}")
    return readings(lines)


def _split(lines: DataFrame) -> DataFrame:
    body = strip_trailing_cr(F.col("line"))
    staged = lines.select(*LINE_COLUMNS, body.alias("_body"))
    return staged.select("*", split_tabs(F.col("_body")).alias("_fields"))


def _raw(position: int) -> Column:
    return field(F.col("_fields"), position)


def raw_measure_texts(lines: DataFrame) -> DataFrame:
    """The five raw measure fields of every line, null where absent."""
    staged = _split(lines)
    return staged.select(
        "file_name",
        "line_no",
        *[_raw(pos).alias(f"{name}_raw") for name, pos in RAW_MEASURE_FIELDS.items()],
    )


def clean_measure_texts(lines: DataFrame) -> DataFrame:
    """Every line's measure fields with commas and ASCII white space deleted."""
    raw = raw_measure_texts(lines)
    return raw.select(
        "file_name",
        "line_no",
        *[clean_numeric(F.col(f"{n}_raw")).alias(f"{n}_txt") for n in RAW_MEASURE_FIELDS],
    )


def validate_measure_texts(lines: DataFrame) -> DataFrame:
    """Cleaned measure texts kept only when they are valid numbers.

    The five ``*_txt`` columns use the double rule; ``humidity_int_txt`` keeps the
    humidity text only when it is a 32-bit integer.
    """
    cleaned = clean_measure_texts(lines)
    return cleaned.select(
        "file_name",
        "line_no",
        *[validate_numeric_text(F.col(f"{n}_txt"), "double").alias(f"{n}_txt") for n in RAW_MEASURE_FIELDS],
        validate_numeric_text(F.col("humidity_txt"), "int").alias("humidity_int_txt"),
    )


def parse_measure_fields(lines: DataFrame) -> DataFrame:
    """Every line's five measure fields as doubles; invalid values are null."""
    raw = raw_measure_texts(lines)
    return raw.select(
        "file_name",
        "line_no",
        *[parse_measure(F.col(f"{n}_raw")).alias(n) for n in RAW_MEASURE_FIELDS],
    )


def line_dates(lines: DataFrame) -> DataFrame:
    """Every line's date from its first three fields, null when not a real date."""
    staged = _split(lines)
    return staged.select(
        "file_name", "line_no", date_from_text_parts(_raw(1), _raw(2), _raw(3)).alias("date")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and the first reason it is not a reading.

    ``reason`` is null for a reading, else one of ``blank`` (empty or white space
    only), ``short`` (fewer than four fields), ``bad_date`` (fields 1-3 are not a
    real date) or ``no_station`` (field 4 empty).

    The work is staged in successive projections so every text is trimmed,
    cleaned and matched once per line. Most lines are plain (``PLAIN_LINE``): one match
    of the whole line then stands for all steps on its single fields.
    """
    staged = _split(lines).withColumn("_plain", F.col("_body").rlike(PLAIN_LINE))
    measures = list(RAW_MEASURE_FIELDS.items())
    plain = F.col("_plain")
    texts = staged.select(
        *LINE_COLUMNS,
        "_body",
        "_plain",
        F.size("_fields").alias("_n_fields"),
        (~plain & is_blank(F.col("_body"))).alias("_blank"),
        *[F.when(plain, _raw(i)).otherwise(trim_space(_raw(i))).alias(f"_d{i}") for i in (1, 2, 3)],
        _raw(4).alias("station"),
        *[F.when(plain, _raw(pos)).otherwise(clean_numeric(_raw(pos))).alias(f"_c_{name}") for name, pos in measures],
    )
    numbers = texts.select(
        *LINE_COLUMNS,
        "_body",
        "_n_fields",
        "_blank",
        "station",
        *[integer_text_value(F.col(f"_d{i}"), plain).alias(f"_i{i}") for i in (1, 2, 3)],
        *[decimal_value(F.col(f"_c_{name}"), plain).alias(f"_x_{name}") for name, _ in measures],
    )
    typed = numbers.select(
        *LINE_COLUMNS,
        "_body",
        "_n_fields",
        "_blank",
        "station",
        date_from_parts(F.col("_i1"), F.col("_i2"), F.col("_i3")).alias("date"),
        *[finite(F.col(f"_x_{name}")).alias(name) for name, _ in measures],
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n_fields") < 4, F.lit("short"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("station") == "", F.lit("no_station"))
    )
    parsed = typed.select(
        *LINE_COLUMNS,
        "_body",
        "date",
        "station",
        *[name for name, _ in measures],
        row_mean([F.col("tmax"), F.col("tmin")]).alias("temp"),
        reason.alias("reason"),
    )
    # Filters on these columns would otherwise be pushed below the projections
    # with every expression inlined into them, parsing each line several times;
    # a filter cannot move below a generator's output, so one-row ``inline``
    # keeps the parse to a single evaluation per line.
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def readings(lines: DataFrame) -> DataFrame:
    """Typed daily readings: every line with a valid date and station code.

    Columns: date, station, pressure, humidity, temp (mean of maximum and
    minimum), rain, file_name, line_no, landed_at. Repeated lines stay.
    """
    return parse_lines(lines).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def readings_with_text(lines: DataFrame) -> DataFrame:
    """Readings plus their maximum, minimum and line text without a trailing CR."""
    return (
        parse_lines(lines)
        .where(F.col("reason").isNull())
        .select(*READING_COLUMNS, "tmax", "tmin", F.col("_body").alias("line_text"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not a reading, unchanged, with the first reason it fails."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "landed_at", "reason"
    )


def ingest(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and write readings and quarantined lines as one table.

    The table at ``path`` is partitioned by ``kind`` (``reading`` or
    ``rejected``), so both outputs come from a single parse of every line.
    Returns the readings and the quarantined lines read back from it.
    """
    parsed = parse_lines(lines)
    rejected = F.col("reason").isNotNull()
    rows = parsed.select(
        *READING_COLUMNS,
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("reading")).alias("kind"),
    )
    rows.write.mode("overwrite").partitionBy("kind").parquet(path)
    # With the schema, so that a table without rows can be read too.
    table = lines.sparkSession.read.schema(rows.schema).parquet(path)
    readings = table.where(F.col("kind") == "reading").select(*READING_COLUMNS)
    quarantine = table.where(F.col("kind") == "rejected").select(
        "file_name", "line_no", "line", "landed_at", "reason"
    )
    return readings, quarantine
