"""Web archives: writing pages, normalising monolithic gzip files, reading by index."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.util import cut_lineage, ship_package

GAP = b"\r\n\r\n"
CHUNK = 1 << 20
#: Records of an archive that one task reads back.
READ_RECORDS = 2_000
#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1_000


def page_records(pages: DataFrame, captured_at: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per row of ``pages (page_id, url, html)``, as a single column ``value``.

    The payload is the html in UTF-8, empty when null.  Of pages with equal
    payloads of at least ``REVISIT_BYTES`` bytes the one with the largest
    page_id becomes a response and the others revisit it, without payload; all
    other pages are responses.  Rows that repeat a page_id are alike.  A null
    url is left out of the record; a null page_id gives an empty record name
    and is never referred to.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.regexp_replace(F.col("url").cast("string"), r"[\x00-\x20]", "").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "same": F.sha2("payload", 256)})
    first = (
        rows.filter(F.col("size") >= REVISIT_BYTES)
        .groupBy("same").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    rows = rows.join(first, "same", "left")
    revisit = F.coalesce(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.lit(False)) & (F.col("size") >= REVISIT_BYTES)

    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields: list[Column] = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.lit(f"WARC-Date: {captured_at}"),
        F.when(F.col("url") != "", F.concat(F.lit("WARC-Target-URI: "), F.col("url"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.sha1("payload")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return rows.select(F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"), block).alias("value"))


def write_monolithic(records: DataFrame, folder: str, records_per_file: int = 50_000) -> None:
    """Write records as gzip files that are one stream each, as a plain compressor leaves them."""
    writer = records.write.option("lineSep", GAP.decode()).option("maxRecordsPerFile", records_per_file)
    writer.text(folder, compression="gzip")


def _inflated(source) -> Iterator[bytes]:
    """The inflated content of a gzip file, read once in chunks; further members follow the first."""
    stream = zlib.decompressobj(31)
    data = source.read(CHUNK)
    while data:
        out = stream.decompress(data, CHUNK)
        if out:
            yield out
        data = stream.unconsumed_tail or stream.unused_data
        if stream.eof:
            stream = zlib.decompressobj(31)
        data = data or source.read(CHUNK)


class _Records:
    """Splits an inflated archive into records without holding more than a chunk of one."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.held = chunks, b""

    def _more(self) -> bool:
        chunk = next(self.chunks, b"")
        self.held += chunk
        return bool(chunk)

    def head(self) -> bytes | None:
        """The next record's header with its closing blank line, or None at the end."""
        self.held = self.held.lstrip(b"\r\n")
        while GAP not in self.held:
            if not self._more():
                if self.held.strip():
                    raise ValueError(f"truncated WARC header: {self.held[:80]!r}")
                return None
            self.held = self.held.lstrip(b"\r\n")
        head, _, self.held = self.held.partition(GAP)
        return head + GAP

    def block(self, size: int) -> Iterator[bytes]:
        while size:
            if not self.held and not self._more():
                raise ValueError("truncated WARC record")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def header_fields(head: bytes) -> dict[str, str]:
    """Field names in lower case with their values."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def normalise_file(path: str, target: str) -> int:
    """Rewrite one archive with every record as its own gzip member; returns the number of records.

    ``target`` gets a sidecar ``<target>.idx`` with a line per record: offset
    and length of its member, record type and record name, separated by tabs.
    """
    source, name = fs.FileSystem.from_uri(path)
    sink, out_name = fs.FileSystem.from_uri(target)
    sink.create_dir(out_name.rpartition("/")[0], recursive=True)
    offset, entries = 0, []
    with source.open_input_stream(name, compression=None) as file, sink.open_output_stream(out_name, compression=None) as out:
        records = _Records(_inflated(file))
        while (head := records.head()) is not None:
            fields = header_fields(head)
            member = zlib.compressobj(6, zlib.DEFLATED, 31)
            size = out.write(member.compress(head))
            for part in records.block(int(fields["content-length"])):
                size += out.write(member.compress(part))
            size += out.write(member.compress(GAP) + member.flush())
            entries.append(f"{offset}\t{size}\t{fields.get('warc-type', '')}\t{fields.get('warc-record-id', '')}\n")
            offset += size
    with sink.open_output_stream(f"{out_name}.idx", compression=None) as index:
        index.write("".join(entries).encode())
    return len(entries)


def normalise_archives(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Normalise every ``*.gz`` file of ``folder`` into ``target``; returns ``(archive, records)``.

    Each file is inflated once, as a stream, by one task.  A task names its
    output uniquely, and only the outputs of tasks that finished are returned,
    so a repeated or lost task leaves no half archive in the result.
    ``folder`` and ``target`` must be reachable from every executor.
    """
    ship_package()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    # Paths only; the files' contents are not read here.
    files = files.repartitionByRange(max(1, files.count()), "path")

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
                records = normalise_file(_uri(path), archive)
                yield pa.RecordBatch.from_pydict({"archive": [archive], "records": pa.array([records], pa.int64())})

    return cut_lineage(files.mapInArrow(run, "archive string, records long"), "archives")


def _uri(path: str) -> str:
    """Spark writes local paths with one slash after ``file:``; URIs have three."""
    return f"file:///{path[6:].lstrip('/')}" if path.startswith("file:/") else path


def read_archives(archives: DataFrame) -> DataFrame:
    """Read normalised archives ``(archive, records)`` back through their sidecar indexes.

    Returns per record: ``page_id``, ``payload_bytes`` and ``payload_digest``
    (bare hexadecimal SHA-1) of the full payload, ``record_type`` and
    ``refers_to``.  For a revisit, which has no payload, size and digest are
    those its header states; otherwise both are computed, and a payload that
    contradicts its header is an error.
    """
    ship_package()
    blocks = archives.filter("records > 0").select("archive", F.explode(F.sequence(F.lit(0), F.col("records") - 1, F.lit(READ_RECORDS))).alias("start"))
    tasks = archives.sparkSession.sparkContext.defaultParallelism * 4
    page = lambda name: int(name.rpartition(":")[2].strip(">")) if name and not name.endswith(":>") else None

    def run(batches):
        for batch in batches:
            for archive, start in zip(*(c.to_pylist() for c in batch.columns)):
                found = []
                source, name = fs.FileSystem.from_uri(archive)
                with source.open_input_stream(f"{name}.idx", compression=None) as file:
                    index = [line.split(b"\t") for line in file.read().splitlines()[start : start + READ_RECORDS]]
                with source.open_input_file(name) as file:
                    for offset, size, *_ in index:
                        record = zlib.decompress(file.read_at(int(size), int(offset)), 31)
                        head, _, block = record.partition(GAP)
                        fields = header_fields(head)
                        http, _, payload = block[: int(fields["content-length"])].partition(GAP)
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        size = len(payload)
                        if fields["warc-type"] == "revisit":
                            size = int(header_fields(http)["content-length"])
                        elif hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{archive}: {fields['warc-record-id']} does not match its digest")
                        found.append((page(fields["warc-record-id"]), size, digest, fields["warc-type"], page(fields.get("warc-refers-to"))))
                columns = [pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return blocks.repartition(tasks).mapInArrow(run, schema)
