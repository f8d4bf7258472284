"""Web archives (WARC 1.1): writing pages with deduplicated payloads, and reading archives back.

A payload that another record already holds is written as a revisit. A record
too long for one piece is cut into segments: a first record and continuations
that may lie in any file. Reading groups the segments by the record they
continue, orders them, checks the total length, and undoes chunked framing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
# Payloads shorter than this are always stored.
LEAST_BYTES = 1000
SEGMENT_CHARS = 32_768
RECORDS_A_FILE = 4096
READ_BYTES = 1 << 20


def record_id(number: Column) -> Column:
    """A UUID of version 8 that holds a whole number."""
    digits = F.lpad(F.hex(number), 16, "0")
    part = lambda start, length: F.substring(digits, start, length)
    return F.lower(
        F.concat(
            F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3),
            F.lit("-8"), part(16, 1), F.lit("00-000000000000>"),
        )
    )


def record_number(name: Column) -> Column:
    """The whole number in an identifier that ``record_id`` made."""
    part = lambda start, length: F.substring(name, start, length)
    return F.conv(F.concat(part(11, 8), part(20, 4), part(26, 3), part(31, 1)), 16, -10).cast("long")


def _headers(**values: Column) -> Column:
    """Header lines; a null value leaves its line out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value.cast("string")) for name, value in values.items()]
    return F.concat_ws(LINE, F.lit("WARC/1.1"), *lines)


def write_warc(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    least_bytes: int = LEAST_BYTES,
    segment_chars: int = SEGMENT_CHARS,
) -> None:
    """Write one record for each page to gzip files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the greatest id is stored and the others become revisits of it. A null
    payload counts as empty, a null address as ``about:blank``. Pages with a
    null id are left out. Other columns are ignored. A record of more than
    ``segment_chars`` characters is cut into segments.
    """
    rows = pages.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_column), F.lit("about:blank")), r"[\r\n]+", "").alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
    )
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    size = F.octet_length("payload")
    # only ids and digests are grouped; a payload that very many pages share is one row for each task
    stored = rows.filter(size >= least_bytes).groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n"))
    stored = stored.filter("n > 1").select("digest", "stored")
    rows = rows.join(stored, "digest", "left").withColumn("revisit", F.coalesce(F.col("stored") != F.col("id"), F.lit(False)))

    answer = F.concat_ws(LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"))
    chunk = F.concat(F.lower(F.hex(size.cast("long"))), F.lit(LINE), F.col("payload"), F.lit(LINE))
    framed = F.concat(F.when(size > 0, chunk).otherwise(""), F.lit("0" + LINE * 2))
    block = F.concat(answer, F.lit(LINE + "Transfer-Encoding: chunked" + LINE * 2), framed)
    block = F.when(F.col("revisit"), F.concat(answer, F.lit(LINE * 2))).otherwise(block)
    last = F.greatest(F.ceil(F.char_length("block") / segment_chars), F.lit(1)).cast("int")
    rows = rows.withColumn("block", block).withColumn("last", last)
    parts = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("last"))).alias("segment"))
    part = F.substring("block", (F.col("segment") - 1) * segment_chars + 1, F.lit(segment_chars))

    first, cut = F.col("segment") == 1, F.col("last") > 1
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    own = record_id(F.col("id"))
    later = F.concat(F.substring(own, 1, 34), F.lpad(F.hex(F.col("segment").cast("long")), 12, "0"), F.lit(">"))
    head = _headers(
        WARC_Type=kind,
        WARC_Record_ID=F.when(first, own).otherwise(F.lower(later)),
        WARC_Date=F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.when(first, F.concat(F.lit("sha1:"), "digest")),
        WARC_Refers_To=F.when(first & F.col("revisit"), record_id(F.col("stored"))),
        WARC_Profile=F.when(
            first & F.col("revisit"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        ),
        WARC_Segment_Number=F.when(cut, F.col("segment")),
        WARC_Segment_Origin_ID=F.when(~first, own),
        WARC_Segment_Total_Length=F.when(cut & (F.col("segment") == F.col("last")), F.octet_length("block")),
        Content_Type=F.when(first, F.lit("application/http; msgtype=response")),
        Content_Length=F.octet_length("part"),
    )
    # the two line ends that close a record are the writer's line separator
    records = parts.withColumn("part", part).select(F.concat(head, F.lit(LINE * 2), F.col("part")).alias("value"))
    options = {"lineSep": LINE * 2, "compression": "gzip", "maxRecordsPerFile": RECORDS_A_FILE}
    records.write.options(**options).text(path)


def _plain(content: memoryview) -> Iterator[bytes]:
    """The bytes of a file, unpacked if it is gzip (one member or many), in pieces."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield from (bytes(content[at : at + READ_BYTES]) for at in range(0, len(content), READ_BYTES))
        return
    at = 0
    while at < len(content):
        member = zlib.decompressobj(31)
        while not member.eof and at < len(content):
            taken = content[at : at + READ_BYTES]
            yield member.decompress(taken)
            at += len(taken) - len(member.unused_data)


def records(content: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record in a file."""
    pieces, held = _plain(content), bytearray()

    def fill(wanted: int) -> bool:
        while len(held) < wanted:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while fill(1) and held[0] in b"\r\n":
            del held[: len(held) - len(held.lstrip(b"\r\n"))]
        end = -1
        while held and (end := held.find(b"\r\n\r\n")) < 0 and fill(len(held) + 1):
            pass
        if end < 0:
            return
        lines = held[:end].decode("utf-8", "replace").split(LINE)[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        size = end + 4 + int(headers.get("content-length", 0))
        fill(size)
        yield headers, bytes(held[end + 4 : size])
        del held[:size]


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP answer, without chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = (line.partition(b":") for line in head.lower().split(b"\r\n"))
    if not any(name.strip() == b"transfer-encoding" and b"chunked" in value for name, _, value in fields):
        return body
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        size = int(body[at:line].split(b";")[0] or b"0", 16)
        if not size:
            break
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
    return b"".join(parts)


RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records of all archives under ``path``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest`` and ``payload``. A revisit has no payload of its own. A
    record whose segments are missing, or do not add up to the stated length,
    has a null payload. Files are read whole, one at a time in each task.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def describe(headers: dict[str, str]) -> list[str | None]:
        names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to", "warc-payload-digest")
        return [headers.get(name) for name in names]

    def read(segments: bool):
        def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kinds = [pa.string()] * 5 + ([pa.string(), pa.int32(), pa.int64()] if segments else []) + [pa.binary()]
            names = [str(i) for i in range(len(kinds))]
            for batch in batches:
                rows, held = [], 0
                for content in batch["content"]:
                    for headers, block in records(memoryview(content.as_buffer())):
                        number = headers.get("warc-segment-number")
                        if headers.get("warc-type") not in ("response", "revisit", "continuation") or segments != bool(number):
                            continue
                        row = describe(headers)
                        if segments:
                            total = headers.get("warc-segment-total-length")
                            origin = headers.get("warc-segment-origin-id") or row[0]
                            row += [origin, int(number), int(total) if total else None, block]
                        else:
                            row.append(None if row[1] == "revisit" else http_payload(block))
                        rows.append(row)
                        held += len(block)
                        if held > 16 * READ_BYTES:
                            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

        return parse

    def unframe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = [block and http_payload(block) for block in batch["block"].to_pylist()]
            yield pa.record_batch([*batch.columns[:5], pa.array(payload, pa.binary())], [*batch.schema.names[:5], "payload"])

    whole = files.mapInArrow(read(segments=False), f"{RECORD}, payload binary")
    pieces = files.mapInArrow(read(segments=True), f"{RECORD}, origin string, segment int, total long, block binary")
    first = [F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in pieces.columns[:5]]
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = pieces.groupBy("origin").agg(*first, F.max("total").alias("total"), ordered.alias("parts"))
    block = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["block"]))
    joined = joined.withColumn("block", block).filter("record_id is not null")
    right = (F.octet_length("block") == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    joined = joined.select(*pieces.columns[:5], F.when(right, F.col("block")).alias("block"))
    return whole.unionByName(joined.mapInArrow(unframe, f"{RECORD}, payload binary"))
