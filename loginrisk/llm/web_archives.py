"""Web archives: writing pages as WARC records and putting them together again.

A page's answer is stored once. Later pages with the same content point to it
as revisits. Long blocks are cut into segments: a first record and continuation
records, which name the first one and their number. Reading joins the segments
in order, checks the total length and undoes the chunked transfer framing.

Archives are plain files that Spark's text writer compresses, so they can lie in
any store that Spark reaches. Their names end in ``.txt.gz``.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginrisk.runtime import run_dir, ship_package, write_table

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 4 << 10
#: Shorter contents are always stored themselves.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 1000
_END = "\r\n"
_HTTP = _END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]) + _END
_CHUNKED = "Transfer-Encoding: chunked" + _END


def _cut(value: str, size: int) -> Column:
    """Parts of a binary column, as strings of the same bytes; an empty value is one empty part."""
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(value) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(value, at + 1, size).cast("string"))


def _head(fields: dict[str, Column | str]) -> Column:
    """A record's head; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value))
             for name, value in fields.items()]
    return F.concat_ws(_END, F.lit("WARC/1.1"), *lines, F.lit(_END))


def _revisits(pages: DataFrame, id_col: str, at_least: int) -> DataFrame:
    """Pages whose content a page with a larger id has too, with that id as ``refers_to``."""
    long = pages.filter((F.col("size") >= at_least) & F.col(id_col).isNotNull()).select(id_col, "digest", "size")
    kept = long.groupBy("digest", "size").agg(F.max(id_col).alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    # Written first, so that the join can split a content with very many copies.
    kept = write_table(kept.drop("n"), run_dir(pages.sparkSession, "repeated-contents"))
    return long.join(kept, ["digest", "size"]).filter(F.col(id_col) != F.col("refers_to")).select(
        F.col(id_col).alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct()


def _one_line(address: Column) -> Column:
    """An address without line ends, which would end its header line."""
    return F.replace(F.replace(address, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write one record per page, with its continuations, to WARC files in the new folder ``path``.

    A null text is an empty one, a null address is left out, and a page without
    an id is stored itself. Repeated rows are written each.
    """
    body = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    source = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"), body.alias("body")).select(
        "*", F.sha1("body").alias("digest"), F.octet_length("body").alias("size"))
    again = _revisits(source, id_col, revisit_bytes)
    joined = source.join(again, (F.col(id_col) == F.col("_id")) & (F.col("digest") == F.col("_digest")), "left")

    chunks = F.array_join(F.transform(_cut("body", CHUNK_BYTES), lambda part: F.when(part == "", "").otherwise(F.concat(
        F.lower(F.hex(F.octet_length(part))), F.lit(_END), part, F.lit(_END)))), "")
    answer = F.concat(F.lit(_HTTP + _CHUNKED + _END), chunks, F.lit("0" + _END + _END))
    block = F.when(F.col("refers_to").isNull(), answer).otherwise(F.lit(_HTTP + _END))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(">"))
    # A random name for each record, since repeated rows have one page id.
    origin = F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))
    framed = joined.select(
        name.alias("name"), "url", "refers_to", "digest", origin.alias("origin"), block.cast("binary").alias("block"))
    parts = framed.select("*", F.octet_length("block").alias("total"), _cut("block", SEGMENT_BYTES).alias("parts"))

    def record(part: Column, i: Column) -> Column:
        first, several = i == 0, F.size("parts") > 1
        kind = F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
        refers = F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))
        return F.concat(_head({
            "WARC-Type": kind,
            "WARC-Record-ID": F.when(first, F.col("origin")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
            "WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
            "WARC-Target-URI": F.when(first, _one_line(F.col("url"))),
            "WARC-Page": F.when(first, F.col("name")),
            "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), F.col("digest"))),
            "WARC-Refers-To": F.when(first, refers),
            "WARC-Segment-Number": F.when(several, (i + 1).cast("string")),
            "WARC-Segment-Origin-ID": F.when(~first, F.col("origin")),
            "WARC-Segment-Total-Length": F.when(several & (i + 1 == F.size("parts")), F.col("total").cast("string")),
            "Content-Type": F.when(first, "application/http; msgtype=response"),
            "Content-Length": F.octet_length(part).cast("string"),
        }), part)

    (parts.select(F.explode(F.transform("parts", record)).alias("value")).write
     .option("lineSep", _END + _END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Heads and blocks of the records in an archive; a damaged length ends with an error."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split(_END)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record begins at byte {at}")
        # Lines without a colon, such as folded ones, tell nothing that is read here.
        fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
        at = end + 4 + int(fields["Content-Length"])
        yield fields, content[end + 4:at]
        at += 4


def payload(block: bytes) -> bytes:
    """The content of an HTTP answer, without its head and chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _page(name: str | None) -> str | None:
    return (name or "").removeprefix("<urn:page:").removesuffix(">") or None


_FIELDS = "page string, kind string, refers_to string, digest string, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page: ``page``, ``kind``, ``refers_to``, ``digest`` (as stored) and ``payload``.

    A revisit has no payload of its own. Segments that miss a part or the right
    total length give a null payload.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x.as_py() for batch in batches for x in batch.column(0)):
            rows = [(_page(f.get("WARC-Page")), f["WARC-Type"], _page(f.get("WARC-Refers-To")),
                     f["WARC-Payload-Digest"].removeprefix("sha1:"), payload(block) if f["WARC-Type"] == "response" else None)
                    for f, block in _records(gzip.decompress(content)) if "WARC-Segment-Number" not in f]
            yield _batch(rows, ["page", "kind", "refers_to", "digest", "payload"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x.as_py() for batch in batches for x in batch.column(0)):
            rows = [(f.get("WARC-Segment-Origin-ID", f["WARC-Record-ID"]), int(f["WARC-Segment-Number"]), _page(f.get("WARC-Page")),
                     f.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
                     int(f.get("WARC-Segment-Total-Length", 0)) or None, block)
                    for f, block in _records(gzip.decompress(content)) if "WARC-Segment-Number" in f]
            yield _batch(rows, ["origin", "number", "page", "digest", "total", "block"])

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):  # long blocks, so one at a time
                page, digest, block = (column[row].as_py() for column in batch.columns)
                yield _batch([(page, "response", None, digest, None if block is None else payload(block))],
                             ["page", "kind", "refers_to", "digest", "payload"])

    parts = files.mapInArrow(segments, "origin string, number int, page string, digest string, total bigint, block binary")
    ordered = F.sort_array(F.collect_list(F.struct("number", "block")))
    joined = parts.groupBy("origin").agg(F.max("page").alias("page"), F.max("digest").alias("digest"),
                                         F.max("total").alias("total"), ordered.alias("parts"))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    joined = joined.select("page", "digest", "total", block.alias("block")).select(
        "page", "digest", F.when(F.octet_length("block") == F.col("total"), F.col("block")).alias("block"))
    return files.mapInArrow(whole, _FIELDS).union(joined.mapInArrow(undo, _FIELDS))


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload": pa.binary(), "block": pa.binary(), "number": pa.int32(), "total": pa.int64()}
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds.get(n, pa.string())) for n, c in zip(names, columns)], names=names)
