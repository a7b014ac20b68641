"""Write pages as WARC archives and read archives of any size in parallel.

A task that starts mid-archive cannot distinguish a real record from one embedded in a payload, so the
reader validates record boundaries first. Each task lists the well-formed candidate records in its byte
range along with their successor offsets. Pointer jumping from the start of the file then resolves the
first real record in each range. Only records reachable from the start of the file are read.
"""

import math
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallycast.llm.files import create_file, open_file
from tallycast.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    join_skewed,
    limit_arrow_batches,
    row_key,
    checkpoint_and_clean_shuffle,
)
from tallycast.llm.warc_records import (
    ArchiveRange,
    format_record,
    gzip_member,
    parse_record,
    payload_digest,
)
from tallycast.plans.execution import repartition_for_compute
from tallycast.sources.storage import Location

ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 4 << 20

_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def _find_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the `ROW_KEY` and `original` of each page that duplicates the payload of a page with a smaller ID."""
    large_pages = pages.filter(F.length("payload") >= min_revisit_bytes)
    digests = checkpoint_and_clean_shuffle(
        large_pages.select(
            *row_key("page_id", "payload"),
            "page_id",
            F.sha2("payload", 256).alias("sha"),
        )
    )
    originals = digests.groupBy("sha").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicates = join_skewed(
        digests,
        checkpoint_and_clean_shuffle(originals.filter("copies > 1")),
        ["sha"],
        "copies",
    )
    revisits = duplicates.filter(~F.col("page_id").eqNullSafe(F.col("first_id")))
    return revisits.select(
        *ROW_KEY, F.struct(F.col("first_id").alias("page_id")).alias("original")
    ).distinct()


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    compress: bool,
    archive_bytes: int,
    date: str,
) -> Iterator[pa.RecordBatch]:
    records = (
        format_record(**page, date=date)
        for batch in batches
        for page in batch.to_pylist()
    )
    records = map(gzip_member, records) if compress else records
    for file_index, first_record in zip(count(), records):
        path = f"{folder}/part-{TaskContext.get().partitionId():05}-{file_index:03}.warc{'.gz' if compress else ''}"
        bytes_written = 0
        with create_file(path) as file:
            for record in chain([first_record], records):
                bytes_written += file.write(record)
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"path": [path], "length": [bytes_written]})


def write_archives(
    pages: DataFrame,
    folder: str,
    compress: bool = True,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to an empty shared folder and return each archive's `path` and `length`.

    The payload is the UTF-8 encoded `html`, or empty if it is null. Payloads of at least `min_revisit_bytes`
    are deduplicated: pages with the smallest `page_id` (nulls last) become response records and the rest
    become revisit records. A missing URL is written as "about:blank", and whitespace in URLs is percent-encoded.
    A retried task rewrites the same files, so executor loss causes no missing or duplicate records.
    """
    if Location(pages.sparkSession, folder).children():
        raise FileExistsError(f"{folder} is not empty.")
    limit_arrow_batches(pages.sparkSession)
    pages = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    pages_with_originals = join_on_row_key(
        pages, _find_revisits(pages, min_revisit_bytes), "page_id", "payload"
    )
    sorted_pages = pages_with_originals.sortWithinPartitions(
        "page_id", "url", F.xxhash64("payload")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(
        _write_partition,
        folder=folder,
        compress=compress,
        archive_bytes=archive_bytes,
        date=date,
    )
    return checkpoint_and_clean_shuffle(
        sorted_pages.mapInArrow(write_fn, "path string, length long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `path` and `length` of each .warc and .warc.gz file in a folder."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path", "length")


def _split_into_ranges(archives: DataFrame, range_bytes: int) -> DataFrame:
    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))
    ).alias("start")
    ranges = archives.filter("length > 0").select("path", "length", start_offsets)
    return ranges.select(
        "path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")
    )


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(row["path"]) as file:
            successors = dict(ArchiveRange(file, row["start"], row["end"]).candidates())
        exits = {}
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
        columns = [
            [row["path"]] * len(exits),
            list(exits),
            [successors[pos] for pos in exits],
            list(exits.values()),
        ]
        yield pa.record_batch(columns, _CANDIDATE_SCHEMA)


def find_record_candidates(
    archives: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return the `offset`, `successor` and `exit` of each candidate record.

    `exit` is the offset at which the candidate's successor chain leaves the byte range or breaks.
    """
    limit_arrow_batches(archives.sparkSession)
    ranges = repartition_for_compute(
        _split_into_ranges(archives, range_bytes), "path", "start"
    )
    return ranges.mapInArrow(_scan_ranges, from_arrow_schema(_CANDIDATE_SCHEMA))


def _resolve_entry_offsets(archives: DataFrame, range_bytes: int) -> DataFrame:
    """Find the first `offset` in each range that is reachable from the start of the file.

    Uses pointer jumping, which doubles the jump distance on each iteration.
    """

    def follow_pointers(df: DataFrame, pointers: DataFrame, column: str) -> DataFrame:
        next_offsets = pointers.select(
            "path", F.col("offset").alias(column), F.col("exit").alias("onward")
        )
        return (
            df.join(next_offsets, ["path", column])
            .withColumn(column, F.col("onward"))
            .drop("onward")
        )

    max_ranges = math.ceil(
        (archives.agg(F.max("length")).first()[0] or 0) / range_bytes
    )
    pointers = find_record_candidates(archives, range_bytes).drop("successor")
    reachable = archives.select("path", F.lit(0).cast("long").alias("offset"))
    for _ in range(max(max_ranges - 1, 1).bit_length()):
        pointers = checkpoint_and_clean_shuffle(pointers)
        reachable = checkpoint_and_clean_shuffle(
            reachable.unionByName(follow_pointers(reachable, pointers, "offset"))
        )
        pointers = follow_pointers(pointers, pointers, "exit")
    range_start = (F.col("offset") - F.col("offset") % range_bytes).alias("start")
    return reachable.groupBy("path", range_start).agg(F.min("offset").alias("offset"))


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = row["path"]
        offset = row["offset"]
        records = []
        with open_file(path) as file:
            archive = ArchiveRange(file, row["start"], row["end"])
            while offset < row["end"]:
                result = archive.record(offset)
                if not result:
                    raise ValueError(
                        f"{path} has no whole WARC record at byte {offset}."
                    )
                headers, payload = parse_record(result[0])
                records.append(
                    (
                        path,
                        offset,
                        list(headers.items()),
                        payload,
                        payload_digest(payload),
                    )
                )
                offset = result[1]
        yield pa.record_batch(list(zip(*records)), _RECORD_SCHEMA)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the `path`, `offset`, `headers`, `payload` and `payload_digest` of every record in the archives.

    Header names are lowercased, and the digest is computed from the bytes read. Records embedded in
    payloads are never returned. An empty file yields no records. A corrupt or truncated file, or one
    compressed as a whole instead of per record, fails the job with the offset of the first invalid record.
    """
    ranges = _split_into_ranges(archives, range_bytes).join(
        _resolve_entry_offsets(archives, range_bytes), ["path", "start"]
    )
    non_empty_ranges = repartition_for_compute(
        ranges.filter(F.col("offset") < F.col("end")), "path", "offset"
    )
    return non_empty_ranges.mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def index_pages(records: DataFrame) -> DataFrame:
    """Return the `page_id`, `payload_bytes`, `payload_digest` and `record_type` of each response and revisit.

    A revisit inherits the size and digest of the response it `refers_to`, or gets nulls if that response is missing.
    """
    headers = F.col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    entries = checkpoint_and_clean_shuffle(
        records.filter(headers["warc-type"].isin("response", "revisit"))
        .select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            headers["warc-type"].alias("record_type"),
            F.when(is_revisit, headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("response"),
        )
        .fillna({"response": ""})
    )
    responses = entries.filter("record_type = 'response'")
    revisits = entries.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    response_metadata = F.struct(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    response_lookup = entries.groupBy("response").agg(
        F.count_if(F.col("record_type") == "revisit").alias("n_revisits"),
        F.min(F.when(F.col("record_type") == "response", response_metadata)).alias(
            "facts"
        ),
    )
    resolved = join_skewed(
        revisits,
        checkpoint_and_clean_shuffle(response_lookup.filter("n_revisits > 0")),
        ["response"],
        "n_revisits",
    )
    resolved = resolved.select("page_id", "record_type", "facts.*")
    return responses.drop("response").unionByName(resolved, allowMissingColumns=True)
