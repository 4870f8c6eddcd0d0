"""Web archives (WARC): write pages as records, and read archives in byte ranges that share no state.

Every record is a gzip member of its own.  A reading task takes a range of bytes, looks for the gzip magic number,
accepts a candidate only if it unpacks to a WARC header, and owns the records that start inside its range.  A first pass
finds the records that reach into the ranges after their own, so that the second starts each range where the last of them
ends: archives that are stored inside a record are part of its payload, and a place without a sound record is damage.
Archives of other programs are read too: page ids and payload lengths are headers of this module's own records only.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltwell.llm.shared import new_folder, stored
from voltwell.session import ship_package

MAGIC = b"\x1f\x8b\x08"
#: Payloads below this many bytes are always written in full.
LEAST_SHARED = 100
#: Bytes of an archive that one task reads.
RANGE = 8 << 20
_READ = 1 << 18


def _record(page: int | None, url: str | None, date: str, html: bytes, digest: str, refers_to: int | None) -> bytes:
    shared = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http if shared else http + html
    fields = {
        "WARC-Type": "revisit" if shared else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Page-ID": "" if page is None else page,
        "X-Payload-Length": len(html),
        "Content-Length": len(block),
    }
    if shared:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        # Each attempt writes a file of its own; only files of attempts that succeed are listed in the result.
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    page, url, html, digest, refers_to = (x.as_py() for x in row)
                    data = _record(page, url, date, (html or "").encode(), digest, refers_to)
                    out.write(data)
                    size += len(data)
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "size": [size]})
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` to WARC files below ``folder``; the result lists them with their sizes.

    Of records with equal payloads of LEAST_SHARED bytes or more, the one with the smallest page id holds the
    payload and the others point to it; rows that repeat this id are written in full.  A null payload is empty, and
    rows without a page id are written in full.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"), F.sha2(html.cast("binary"), 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))
    return stored(rows.mapInArrow(_write(folder, date), "file string, size long"), "archives")


def members(source, start: int, end: int) -> Iterator[tuple[bytes, int]]:
    """The unpacked records that start in ``source`` from byte ``start`` to before ``end``, each with the byte after it."""
    at, window, base = start, b"", start
    while at < end:
        if at + len(MAGIC) > base + len(window):
            source.seek(at)
            base, window = at, source.read(_READ)
            if len(window) < len(MAGIC):
                return
        found = window.find(MAGIC, at - base)
        if found < 0:
            at = base + len(window) - len(MAGIC) + 1
            continue
        at = base + found
        if at >= end:
            return
        record, after = _member(source, at)
        if record is not None:
            yield record, after
        at = after


def _member(source, at: int) -> tuple[bytes | None, int]:
    """The member at byte ``at`` and where it ends, or None and the next byte if no sound WARC record starts there."""
    unpack, parts, read, checked = zlib.decompressobj(31), [], at, False
    source.seek(at)
    size = 1 << 14
    try:
        while not unpack.eof:
            data = source.read(size)
            if not data:
                return None, at + 1
            read += len(data)
            parts.append(unpack.decompress(data))
            if not checked and sum(map(len, parts[:2])) >= 5:
                if not b"".join(parts[:2]).startswith(b"WARC/"):
                    return None, at + 1
                checked = True
            size = _READ
    except zlib.error:
        return None, at + 1
    record = b"".join(parts)
    return (record, read - len(unpack.unused_data)) if record.startswith(b"WARC/") else (None, at + 1)


def _chain(source, at: int, end: int, file: str) -> Iterator[bytes]:
    """The records from ``at``, where one starts, to before ``end``; anything else in between is an error."""
    while at < end:
        record, after = _member(source, at)
        if record is None:
            raise ValueError(f"no sound record at byte {at} of {file}")
        yield record
        at = after


def _reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the records of a range end that go on beyond it."""
    for batch in batches:
        for file, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            files, path = fs.FileSystem.from_uri(file)
            with files.open_input_file(path) as source:
                after = max((after for _, after in members(source, start, end)), default=0)
            if after > end:
                yield pa.RecordBatch.from_pydict({"file": [file], "end": [end], "after": [after]})


def _headers(head: bytes) -> dict[str, str]:
    """Header fields by their names in lower case; lines that start with a blank go on with the field before."""
    lines = re.sub(rb"\r?\n[ \t]+", b" ", head).decode("utf-8", "replace").splitlines()[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}


def _unchunked(body: bytes) -> bytes:
    """The body of an HTTP message that was sent in chunks; as it is if it does not consist of chunks."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n + 2
    return body


def _matches(payload: bytes, digest: str) -> bool:
    """Whether ``algorithm:value`` is the digest of ``payload``, in hexadecimal or base 32; True for unknown algorithms."""
    name, _, value = digest.partition(":")
    name = name.lower().replace("-", "")
    if name not in ("md5", "sha1", "sha256", "sha384", "sha512"):
        return True
    own = hashlib.new(name, payload)
    return value.lower() == own.hexdigest() or value.upper().rstrip("=") == base64.b32encode(own.digest()).decode().rstrip("=")


def _text(payload: bytes, http: dict[str, str]) -> str | None:
    """The payload as text, or None if its type says that it is none."""
    kind = http.get("content-type", "text/html").lower()
    if not re.match(r"text/|[^;]*(html|xml|json)", kind):
        return None
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            payload = zlib.decompressobj(47).decompress(payload)
        except zlib.error:
            return None
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind)
    try:
        return payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _row(record: bytes, file: str) -> tuple[tuple, bytes]:
    """The row of one record, and its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _headers(head)
    payload, http = block[: int(fields["content-length"])], {"content-type": fields.get("content-type", "")}
    if http["content-type"].startswith("application/http"):
        head, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(head)
    kind, digest, size = fields["warc-type"], fields.get("warc-payload-digest"), fields.get("x-payload-length")
    plain = _unchunked(payload) if "chunked" in http.get("transfer-encoding", "").lower() else payload
    if kind == "response" and "warc-truncated" not in fields:
        # Some programs take the digest of the chunks as they were sent, others that of the joined payload.
        whole = digest is None or _matches(plain, digest) or _matches(payload, digest)
        if not whole or size and len(plain) != int(size):
            raise ValueError(f"a damaged record of {fields.get('warc-target-uri')} in {file}")
    if kind != "revisit":
        size, digest = len(plain), digest or f"sha256:{hashlib.sha256(plain).hexdigest()}"
    number = lambda x: int(x) if x else None
    row = (number(fields.get("x-page-id")), fields.get("warc-target-uri"), None if size is None else int(size), digest and digest.removeprefix("sha256:"), kind,
           number(fields.get("x-refers-to-page-id")), _text(plain, http) if kind in ("response", "resource") else None)
    return row, plain


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            files, path = fs.FileSystem.from_uri(file)
            rows, held = [], 0
            with files.open_input_file(path) as source:
                for record in _chain(source, start, end, file):
                    row, payload = _row(record, file)
                    rows.append(row)
                    held += len(payload)
                    if held >= RANGE:
                        yield _batch(rows)
                        rows, held = [], 0
            yield _batch(rows)


_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FIELDS, strict=True)], schema=_FIELDS)


def read_archives(archives: DataFrame, bytes_per_task: int = RANGE) -> DataFrame:
    """``file``, ``size`` -> one row per record: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, html``.

    All types of records are listed.  ``html`` is the text of responses and resources, null for others and for payloads that
    are not text.  ``payload_digest`` names its algorithm unless it is SHA-256.  The ids are null in archives of other programs,
    and so is the length of a payload that a revisit only points to.  The job stops at a record that can't be unpacked, at
    bytes between records and at a response whose payload does not match its digest.
    """
    ship_package(archives.sparkSession)
    step = F.lit(bytes_per_task).cast("long")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), step))
    ranges = archives.select("file", starts.alias("start"), "size").select("file", "start", F.least(F.col("start") + step, "size").alias("end"))
    tasks = max(1, ranges.count())  # Spark would merge the few rows of this table into one task
    far = ranges.repartition(tasks).mapInArrow(_reaching, "file string, end long, after long")
    entered = far.select("file", "after", F.explode(F.sequence("end", F.col("after") - 1, step)).alias("start"))
    begins = stored(entered.groupBy("file", "start").agg(F.max("after").alias("begin")), "ranges")
    ranges = ranges.join(begins, ["file", "start"], "left").select("file", F.coalesce("begin", "start").alias("start"), "end")
    return ranges.where("start < end").repartition(tasks).mapInArrow(
        _read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string")


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives in the shared folder of the cluster."""
    return new_folder(spark, "warc")
