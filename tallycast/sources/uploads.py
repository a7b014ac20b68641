"""Strict ingestion of manually created CSV files with the fields series, date and value.

Spark's CSV reader silently repairs stray quotes and drops blank lines. Ingestion must account for
every line, so uploads are read as text and each line is validated against the record format.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.plans.execution import materialize, repartition_for_compute
from tallycast.plans.joins import broadcast_if_small

HEADER = "unique_id,ds,y"
LINES_PER_FILE = 100_000
LANDING_SCHEMA = "raw_line string"

# A field is either fully quoted, with inner quotes doubled, or contains neither quotes nor commas.
FIELD_PATTERN = r'(?:"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
RECORD_PATTERN = rf"\A{FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_OR_EMPTY_PATTERN = r"\A(-?[0-9]+(\.[0-9]+)?)?\z"


def land_uploads(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_FILE
) -> DataFrame:
    """Write `file_id, line_no, raw_line` rows as UTF-8 CSV files, in one directory per upload.

    Large uploads are split into chunks so that no single task writes a whole upload. Every chunk
    starts with the standard header, which replaces the upload's own first line. Returns the lines
    that were rejected because they contain a line break.
    """
    is_body = F.col("line_no") != 1
    has_line_break = F.col("raw_line").rlike(r"[\r\n]")
    body = lines.filter(is_body & ~has_line_break).select(
        "file_id",
        F.floor(F.col("line_no") / lines_per_piece).alias("piece_no"),
        "line_no",
        "raw_line",
    )
    headers = body.select(
        "file_id", "piece_no", F.lit(HEADER).alias("raw_line")
    ).distinct()
    (
        repartition_for_compute(
            body.unionByName(headers, allowMissingColumns=True), "file_id", "piece_no"
        )
        .sortWithinPartitions("file_id", "piece_no", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_id", "piece_no")
        .text(folder)
    )
    return lines.filter(is_body & has_line_break).select("file_id", "raw_line")


def _extract_fields() -> Column:
    """Split a line into three unquoted fields, or fewer if malformed. Newline is a safe delimiter: lines have none."""
    delimited = F.regexp_replace("raw_line", RECORD_PATTERN, "$1$2\n$3$4\n$5$6")
    return F.split(F.replace(delimited, F.lit('""'), F.lit('"')), "\n")


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding `unique_id`, `ds`, `y` and a `status` of valid, invalid or blank."""
    parsed_date = F.when(
        F.col("ds").rlike(ISO_DATE_PATTERN), F.col("ds").try_cast("date")
    )
    is_valid = (
        (F.col("unique_id") != "")
        & parsed_date.isNotNull()
        & F.col("y").rlike(NUMBER_OR_EMPTY_PATTERN)
    )
    status = (
        F.when(F.trim("raw_line") == "", "blank")
        .when(is_valid, "valid")
        .otherwise("invalid")
    )
    return (
        lines.withColumn("fields", _extract_fields())
        .withColumns(
            {
                name: F.trim(F.get("fields", position))
                for position, name in enumerate(HEADER.split(","))
            }
        )
        .withColumns({"status": status, "ds": parsed_date})
        .withColumn(
            "y",
            F.when(
                (F.col("status") == "valid") & (F.col("y") != ""),
                F.col("y").cast("double"),
            ),
        )
        .drop("fields")
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse every line in a landing directory. The first line of each file gets the status `header`."""
    path = F.col("_metadata.file_path")
    lines = (
        spark.read.schema(LANDING_SCHEMA)
        .text(folder, recursiveFileLookup=True)
        .select(
            F.substring_index(F.substring_index(path, "/file_id=", -1), "/", 1)
            .cast("long")
            .alias("file_id"),
            "raw_line",
            F.when(F.col("_metadata.file_block_start") == 0, F.xxhash64(path)).alias(
                "head_of"
            ),
            F.monotonically_increasing_id().alias("read_order"),
        )
    )
    parsed = materialize(_parse_lines(lines))
    first_lines = (
        parsed.filter(F.col("head_of").isNotNull())
        .groupBy("file_id", "head_of")
        .agg(F.min("read_order").alias("read_order"))
        .select("read_order", F.lit(True).alias("is_first"))
    )
    status = F.when(F.col("is_first"), "header").otherwise(F.col("status"))
    return parsed.join(broadcast_if_small(first_lines), "read_order", "left").select(
        "file_id", "raw_line", status.alias("status"), "unique_id", "ds", "y"
    )
