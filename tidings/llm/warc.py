"""Write web pages as WARC archives and read them back.

Pages are range-sorted by id into shards; each shard is written as gzip files, a
member per record, and a new file begins when the last has reached its size.
Tasks write under temporary names. Once all have ended, the files they report
get their final names and a manifest lists them; readers open only what the
manifest lists, so files of lost or repeated tasks never count.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import parallelism, range_bounds, range_number

MANIFEST = "name string, temporary string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"
LEAST_REVISIT = 1000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; paths without a scheme are local."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if "://" not in local else fs.FileSystem.from_uri(local)


def _kind(schema: str) -> pa.Schema:
    return pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind]) for name, kind in map(str.split, schema.split(", "))])


def find_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, answer): pages whose payload another page answers for.

    ``pages``: page_id, digest, bytes. Of equal payloads of 1000 bytes or more the
    largest page_id answers. A payload may fill a third of the table, so its pages
    are joined in 16 parts.
    """
    known = pages.filter("page_id IS NOT NULL").filter(F.col("bytes") >= LEAST_REVISIT)
    answers = known.groupBy("digest").agg(F.max("page_id").alias("answer"), F.count("*").alias("n")).filter("n > 1")
    parts = answers.select("digest", "answer", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part"))
    return known.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(16)).cast("int")).join(parts, ["digest", "part"]).select("page_id", "digest", "answer").distinct()


def record(page_id: int | None, url: str | None, payload: bytes, answer: int | None, date: str) -> bytes:
    """One WARC record with freshly made headers; ``answer`` makes it a revisit without payload."""
    sha1 = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if answer is not None else http + payload
    name = lambda page: f"<urn:page:{page}>"
    fields = [("WARC-Type", "response" if answer is None else "revisit"), ("WARC-Record-ID", name("" if page_id is None else page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if answer is not None:
        fields += [("WARC-Refers-To", name(answer)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", sha1(payload)), ("WARC-Block-Digest", sha1(block)), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return "\r\n".join(["WARC/1.1", *(f"{key}: {value}" for key, value in fields)]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into ``folder``, a new folder; returns the manifest.

    ``pages``: page_id, url, html. Null html is an empty payload. Files end at the
    first record that takes them to ``file_bytes`` compressed. The same pages and
    number of shuffle partitions give the same files. A page that repeats is a
    revisit of its first copy; pages without id are always responses.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    answers = find_revisits(digested.select("page_id", "digest", F.octet_length("html").alias("bytes")))
    # Answers travel with the pages and stand just before them, so pages are shuffled once.
    every = digested.withColumn("answer", F.lit(None).cast("long")).withColumn("is_page", F.lit(1))
    every = every.unionByName(answers.withColumn("is_page", F.lit(0)), allowMissingColumns=True)
    shard = range_number("page_id", range_bounds(pages, "page_id", parallelism(spark)))
    ordered = every.withColumn("shard", shard).repartition(parallelism(spark), "shard").sortWithinPartitions("shard", "page_id", "digest", "is_page", "url")
    run = f"{folder.rstrip('/')}/_temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = _open(run)
        system.create_dir(top, recursive=True)
        out, done, answer, answered = None, [], None, False
        names = ("page_id", "url", "html", "digest", "answer", "is_page", "shard")
        for batch in batches:
            for page_id, url, text, digest, known, is_page, shard in zip(*(batch.column(name).to_pylist() for name in names)):
                if not is_page:
                    answer, answered = (page_id, digest, known), False
                    continue
                refers_to = answer[2] if answer and answer[:2] == (page_id, digest) else None
                if refers_to == page_id and not answered:
                    refers_to, answered = None, True
                if out and (done[-1]["shard"] != shard or done[-1]["bytes"] >= file_bytes):
                    out.close()
                    out = None
                if out is None:
                    number = sum(x["shard"] == shard for x in done)
                    done.append({"shard": shard, "name": f"pages-{shard:05d}-{number:05d}.warc.gz", "temporary": f"{run}/{uuid.uuid4().hex}", "records": 0, "bytes": 0})
                    out = system.open_output_stream(f"{top}/{done[-1]['temporary'].rpartition('/')[2]}", compression=None)
                member = gzip.compress(record(page_id, url, text.encode("utf-8", "surrogatepass"), refers_to, date), 6, mtime=0)
                out.write(member)
                done[-1]["records"] += 1
                done[-1]["bytes"] += len(member)
        if out:
            out.close()
        yield pa.RecordBatch.from_pylist([{k: x[k] for k in _kind(MANIFEST).names} for x in done], _kind(MANIFEST))

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, source = _open(row["temporary"])
                target = f"{_open(folder)[1].rstrip('/')}/{row['name']}"
                # A repeated task finds that the file has its name already.
                if system.get_file_info(source).type != fs.FileType.NotFound:
                    system.move(source, target)
            yield batch

    written = f"{folder.rstrip('/')}/_written"
    ordered.mapInArrow(write, MANIFEST).write.parquet(written)
    manifest = f"{folder.rstrip('/')}/manifest"
    spark.read.schema(MANIFEST).parquet(written).repartition(parallelism(spark), "name").mapInArrow(commit, MANIFEST).write.parquet(manifest)
    return spark.read.schema(MANIFEST).parquet(manifest)


class _Members:
    """Reads a stream of gzip members as one run of bytes."""

    def __init__(self, stream):
        self.stream, self.inflate, self.ready = stream, zlib.decompressobj(31), bytearray()

    def fill(self) -> bool:
        data = self.inflate.unused_data if self.inflate.eof else b""
        if self.inflate.eof:
            self.inflate = zlib.decompressobj(31)
        data = data or self.stream.read(1 << 18)
        self.ready += self.inflate.decompress(data) if data else b""
        return bool(data)

    def take(self, size: int) -> bytes:
        while len(self.ready) < size and self.fill():
            pass
        if len(self.ready) < size:
            raise EOFError("an archive ends inside a record")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out

    def header(self) -> dict[str, str] | None:
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.fill():
                if self.ready:
                    raise EOFError("an archive ends inside a header")
                return None
        lines = self.take(end + 4).decode().split("\r\n")[1:-2]
        return dict(line.split(": ", 1) for line in lines)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives that the folder's manifest lists.

    Digests are lower-case hexadecimal SHA-1, lengths count bytes, both of the full
    payload, also for revisits, whose ``html`` is null. Without ``payloads`` it is
    null for all. A payload that does not match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda name: int(name[len("<urn:page:") : -1]) if name and name != "<urn:page:>" else None
        for name in (name for batch in batches for name in batch.column("name").to_pylist()):
            system, path = _open(f"{folder.rstrip('/')}/{name}")
            rows, held = [], 0
            with system.open_input_stream(path, compression=None) as stream:
                members = _Members(stream)
                while (head := members.header()) is not None:
                    http, _, payload = members.take(int(head["Content-Length"])).partition(b"\r\n\r\n")
                    members.take(4)
                    digest = base64.b32decode(head["WARC-Payload-Digest"][5:])
                    if head["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
                        raise ValueError(f"{name}: payload of {head['WARC-Record-ID']} does not match its digest")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    text = payload.decode("utf-8", "surrogatepass") if payloads and head["WARC-Type"] == "response" else None
                    values = (page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], page(head.get("WARC-Refers-To")), digest.hex(), size, text)
                    rows.append(dict(zip(kinds.names, values)))
                    held += len(payload) if payloads else 100
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = _kind(RECORDS)
    names = spark.read.schema(MANIFEST).parquet(f"{folder.rstrip('/')}/manifest").select("name")
    return names.repartition(parallelism(spark), "name").mapInArrow(read, RECORDS)
