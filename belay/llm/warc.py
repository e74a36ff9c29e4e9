"""Compressed WARC archives of pages, read back by byte range through an index.

The index says where each record lies, how long it is, its URL and the digest
of its payload.  Readers start from the index: they select records in it and
fetch neighbouring ones together, never a whole archive.  Every record is a
gzip member of its own, so any byte range of the index can be unpacked alone
and other WARC tools can read the files too.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from belay.llm.common import read_rows, stored
from belay.session import work_path

ARCHIVE_BYTES = 1 << 30  # a task starts a new archive beyond this size
BLOCK_BYTES = 8 << 20  # records of so many consecutive unpacked bytes are read by one call
GAP_BYTES = 64 << 10  # a gap up to this size is read over rather than opened anew
LEAST_READ, MOST_READ = 2 << 20, 128 << 20  # archive bytes that one task reads back
REVISIT_BYTES = 100  # payloads shorter than this are always stored
DATE = "2024-01-01T00:00:00Z"
INDEX = "page_id bigint, url string, digest string, archive string, block int, offset bigint, length bigint"


def _lines(*lines: Column | str) -> Column:
    return F.concat(*[F.concat(F.lit(x) if isinstance(x, str) else x, F.lit("\r\n")) for x in lines])


def _records(pages: DataFrame, date: str) -> DataFrame:
    """Add digest, payload_bytes, record_type, refers_to and head, all of a record but its payload."""
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload.cast("binary"), 256).alias("digest"),
                        F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    repeated = stored(rows.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated")
    rows = rows.join(repeated, "digest", "left")
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    rows = rows.withColumn("record_type", F.when(again, "revisit").otherwise("response")) \
        .withColumn("refers_to", F.when(again, F.col("first")))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), "payload_bytes"), "")
    body = F.octet_length(http) + F.when(again, 0).otherwise(F.col("payload_bytes"))
    target = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    name = F.lit("<urn:page:")
    head = F.concat(
        _lines("WARC/1.1", F.concat(F.lit("WARC-Type: "), "record_type"),
               F.concat(F.lit("WARC-Record-ID: "), name, F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
               f"WARC-Date: {date}", F.concat(F.lit("WARC-Target-URI: "), target),
               F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest")),
        F.when(again, _lines("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                             F.concat(F.lit("WARC-Refers-To: "), name, "refers_to", F.lit(">")))).otherwise(""),
        _lines("Content-Type: application/http; msgtype=response", F.concat(F.lit("Content-Length: "), body), ""), http)
    return rows.withColumn("head", head)


def _archive_folder(spark: SparkSession, path: str) -> str:
    """The archives' folder as a full URI, which means the same to Spark and to its Python workers."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/archives")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def write_archives(pages: DataFrame, path: str, date: str = DATE) -> DataFrame:
    """Write one record per page to WARC archives under ``path`` and return their index.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored.  The payload is the html in UTF-8, empty for null.  Of equal
    payloads of at least ``REVISIT_BYTES`` the one with the smallest page_id
    is stored; the others are revisit records that name it.  Rows that
    repeat this page_id are stored again.

    The index (``path``/index) has page_id, url, digest, archive (a file in
    ``path``/archives), offset and length, and the block of the archive that
    a reader takes at once.  Each task writes archives of its own under new
    names, and the index lists only those of tasks that finished: what a lost
    executor leaves behind is in no index row.
    """
    spark = pages.sparkSession
    folder = _archive_folder(spark, path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        place.create_dir(root)
        archive, name, block, unpacked = None, "", 0, 0
        for batch in batches:
            places = []
            for record in batch["record"]:
                if archive is None or archive.tell() >= ARCHIVE_BYTES:
                    if archive:
                        archive.close()
                    name, block, unpacked = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    archive = place.open_output_stream(f"{root}/{name}", compression=None)
                elif unpacked >= BLOCK_BYTES:
                    block, unpacked = block + 1, 0
                member = gzip.compress(record.as_buffer(), mtime=0)
                places.append({"archive": name, "block": block, "offset": archive.tell(), "length": len(member)})
                archive.write(member)
                unpacked += len(record.as_buffer())
            found = pa.Table.from_pylist(places, schema=pa.schema(
                {"archive": pa.string(), "block": pa.int32(), "offset": pa.int64(), "length": pa.int64()}))
            for column in ("digest", "url", "page_id"):
                found = found.add_column(0, column, batch[column])
            yield from found.to_batches()
        if archive:
            archive.close()

    body = F.when(F.col("record_type") == "response", F.col("html")).otherwise("")
    record = F.concat("head", body, F.lit("\r\n\r\n")).cast("binary").alias("record")
    _records(pages, date).select(F.col("page_id").cast("bigint"), "url", "digest", record) \
        .mapInArrow(write, INDEX).write.parquet(f"{path}/index")
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def parse_record(record: bytes) -> dict:
    """Type, referred page, payload length and digest of one unpacked record; the payload itself if it is stored."""
    fields, _, block = record[:-4].partition(b"\r\n\r\n")
    named = dict(re.findall(rb"^([\w-]+): *([^\r\n]*)", fields, re.MULTILINE))
    http, _, payload = block.partition(b"\r\n\r\n")
    if len(block) != int(named[b"Content-Length"]):
        raise ValueError("the record's length is not that of its header")
    kind = named[b"WARC-Type"].decode()
    digest = named[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
    size = int(re.search(rb"Content-Length: *(\d+)", http)[1])
    if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError("the payload is not that of its digest")
    refers = re.search(rb"urn:page:(-?\d+)", named.get(b"WARC-Refers-To", b""))
    return {"payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": int(refers[1]) if refers else None, "payload": payload if kind == "response" else None}


def reading_tasks(size: int, cores: int) -> int:
    """In how many tasks to read ``size`` archive bytes: all cores work, on ``LEAST_READ`` to ``MOST_READ`` bytes each."""
    return max(1, -(-size // min(MOST_READ, max(LEAST_READ, size // cores))))


def read_records(selected: DataFrame, path: str, payloads: bool = True) -> DataFrame:
    """Fetch the records that ``selected``, rows of the index of ``path``, names.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page whose record holds a revisit's payload, else null), and with
    ``payloads`` the payload (null for revisits).  Records are sorted by
    offset, and those at most ``GAP_BYTES`` apart are read in one request.
    The tasks share the archives' bytes, so ``selected`` is read once more
    for their sum: its own rows are too small to tell the work.
    """
    folder = _archive_folder(selected.sparkSession, path)
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payloads else {})

    def fetch(table: pa.Table) -> pa.Table:
        rows = table.sort_by("offset").to_pylist()
        place, root = fs.FileSystem.from_uri(folder)
        out, start = [], 0
        with place.open_input_file(f"{root}/{rows[0]['archive']}") as archive:
            while start < len(rows):
                first, end = rows[start]["offset"], start
                stop = first
                while end < len(rows) and rows[end]["offset"] <= stop + GAP_BYTES:
                    stop = max(stop, rows[end]["offset"] + rows[end]["length"])
                    end += 1
                data = archive.read_at(stop - first, first)
                for row in rows[start:end]:
                    at = row["offset"] - first
                    record = parse_record(gzip.decompress(data[at:at + row["length"]]))
                    out.append({"page_id": row["page_id"]} | {k: record[k] for k in kinds if k != "page_id"})
                start = end
        return pa.Table.from_pylist(out, schema=pa.schema(list(kinds.items())))

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    size = selected.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = reading_tasks(size, selected.sparkSession.sparkContext.defaultParallelism)
    return selected.select("page_id", "archive", "block", "offset", "length") \
        .repartition(tasks, "archive", "block").groupBy("archive", "block") \
        .applyInArrow(fetch, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, then read every record back."""
    path = work_path(spark, "warc")
    index = write_archives(read_rows(spark, base, "pages"), path)
    return read_records(index, path, payloads=False)
