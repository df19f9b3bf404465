"""Web archives: write pages, make whole-file gzip archives splittable, and read records by offset.

An archive stored as one gzip stream can only be read sequentially, by a single task. :func:`normalise_archives` does
this once: it rewrites every record as a separate gzip member and stores the offsets in a sidecar index. Any task then
has random access to any record. All folders must be accessible from every executor.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    when,
)

from marketflow.llm.warc_files import (
    RECORD_END,
    new_file,
    open_file,
    read_block,
    read_header,
)
from marketflow.llm.words import BATCH_BYTES
from marketflow.operators.lookups import broadcast_if_small
from marketflow.session import materialize
from marketflow.sources.files import Folder

MIN_REVISIT_BYTES = 1000
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, target_uri string"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_SCHEMA = pa.schema(
    [("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
)


def _record_id(*key_columns: str) -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    digest = md5(to_json(struct(*key_columns)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode whitespace so that the URL is safe in a header line."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(url, lit("about:blank"))


def build_page_records(
    pages: DataFrame, fetched_at: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Serialize each row of ``page_id``, ``url`` and ``html`` as a WARC ``record``; other columns are ignored.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response and the
    others become revisits that refer to it and have no payload. Rows tied on that id are all responses, and null ids
    sort lowest. Null html becomes an empty payload, and a null url becomes ``about:blank``. ``fetched_at`` sets the
    records' ``WARC-Date``, e.g. ``2025-06-17T00:00:00Z``.
    """
    captures = (
        pages.select(
            "page_id",
            _target_uri(col("url")).alias("uri"),
            coalesce("html", lit("")).cast("binary").alias("payload"),
        )
        .withColumn("content", sha2("payload", 256))
        .withColumn("record_id", _record_id("page_id", "uri", "content"))
    )
    originals = materialize(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "uri")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original.page_id")
    )
    http_header = format_string(_HTTP_HEADER, F.length("payload")).cast("binary")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(fetched_at),
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id").cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length("block").cast("string"),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit("\r\n")).cast("binary")
    return (
        captures.join(
            broadcast_if_small(originals, octet_length("original.uri") + 128),
            "content",
            "left",
        )
        .withColumn(
            "block",
            when(is_revisit, http_header).otherwise(concat(http_header, "payload")),
        )
        .select(concat(header, "block", lit(RECORD_END)).alias("record"))
    )


def _create_output_folder(spark: SparkSession, folder: str) -> None:
    """Create an output folder. It must be empty, so that a task can only overwrite its own earlier attempt."""
    target = Folder(spark, folder)
    if target.glob("*"):
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder("")


def _write_stream(
    batches: Iterator[pa.RecordBatch], folder: str, level: int
) -> Iterator[pa.RecordBatch]:
    records = (record.as_buffer() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06}.warc.gz"
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with new_file(path) as archive:
        for record in chain([first], records):
            archive.write(compressor.compress(record))
        archive.write(compressor.flush())
    yield pa.record_batch({"path": [path]})


def write_archives(records: DataFrame, folder: str, level: int = 1) -> DataFrame:
    """Write each partition of ``records`` to an empty folder as one gzip stream, and return each file's ``path``."""
    _create_output_folder(records.sparkSession, folder)
    write_partition = partial(_write_stream, folder=folder, level=level)
    return materialize(
        records.select("record").mapInArrow(write_partition, "path string")
    )


def _normalise_file(source: str, folder: str, level: int) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha1(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    path = f"{folder}/{name}"
    record_count = 0
    offset = 0
    # The index is opened first so that it is committed last: if the index exists, the archive is complete.
    with open_file(source) as raw, new_file(f"{path}.index") as index, new_file(
        path
    ) as archive:
        stream = gzip.GzipFile(fileobj=raw, mode="rb")
        while parsed_header := read_header(stream):
            header, fields = parsed_header
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            chunks = chain([header], read_block(stream, fields), [RECORD_END])
            length = sum(
                archive.write(compressor.compress(chunk)) for chunk in chunks
            ) + archive.write(compressor.flush())
            entry = {
                "archive": name,
                "offset": offset,
                "length": length,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "target_uri": fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            record_count, offset = record_count + 1, offset + length
    return {"source": source, "path": path, "records": record_count, "bytes": offset}


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip archives listed in the ``path`` column to an empty folder, with one gzip member per record.

    Each archive is decompressed in one streaming pass, so memory use is independent of archive and record size. Headers
    and blocks are copied byte for byte. Each new archive gets a ``<name>.index`` sidecar file, in JSON Lines with
    ``INDEX_SCHEMA``. Null and duplicate paths are skipped, and a corrupt archive fails the job.

    Returns the ``source``, new ``path``, ``records`` and ``bytes`` of each archive.
    """

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                try:
                    yield pa.RecordBatch.from_pylist(
                        [_normalise_file(source, folder, level)]
                    )
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"{source} is damaged: {error}") from error

    _create_output_folder(archives.sparkSession, folder)
    paths = archives.select("path").dropna().distinct()
    partitioned = paths.repartitionByRange(max(1, paths.count()), "path")
    return materialize(
        partitioned.mapInArrow(
            normalise_partition, "source string, path string, records long, bytes long"
        )
    )


def _read_member(archive: pa.NativeFile, offset: int, length: int) -> dict:
    stream = io.BytesIO(zlib.decompress(archive.read_at(length, offset), _GZIP_WBITS))
    _, fields = read_header(stream)
    block = b"".join(read_block(stream, fields))
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "fields": fields,
        "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
    }


def _read_members(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for name, members in groupby(entries, lambda entry: entry["archive"]):
        with open_file(f"{folder}/{name}") as archive:
            for member in members:
                records.append(
                    _read_member(archive, member["offset"], member["length"])
                )
                buffered_bytes += member["length"] + len(records[-1]["payload"])
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar index entries of all normalised archives in a folder."""
    return spark.read.json(
        folder, INDEX_SCHEMA, pathGlobFilter="*.index", mode="FAILFAST"
    )


def read_records(
    index: DataFrame, folder: str, split_bytes: int = 8 * 2**20
) -> DataFrame:
    """Read the header ``fields`` and ``payload`` of each record in ``index``. Filter the index to read a subset.

    Archives are partitioned into splits of ``split_bytes``, so a large archive is read by many tasks in parallel.
    """
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.select("archive", "offset", "length")
        .repartition(num_partitions, "archive", floor(col("offset") / split_bytes))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(
            partial(_read_members, folder=folder),
            "fields map<string, string>, payload binary",
        )
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and ``refers_to``.

    Size and digest are computed from the bytes read. A revisit inherits them from the response it references, whose
    page id is ``refers_to``; they are null if that response is missing from ``records``.
    """
    fields = col("fields")
    record_stats = materialize(
        records.select(
            fields["warc-page-id"].try_cast("long").alias("page_id"),
            fields["warc-type"].alias("record_type"),
            coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
                "holder"
            ),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    responses = record_stats.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = record_stats.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    return (
        revisits.join(originals, "holder", "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    )
