"""Metadata and plain-text records derived from WARC response records.

Every response gives a ``metadata`` record with what its headers and page tell, and if it holds
text a ``conversion`` record with that text.  Both name it in ``WARC-Refers-To`` and are complete
WARC/1.1 records, so a file of them is their bytes end to end.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose content is no text of the page, and elements that end a line.  The head needs no
# end tag; all that it may hold is hidden by itself.  A title without one ends with the head.
HIDDEN = re.compile(
    r"<!--.*?(?:-->|$)|<(?:svg|title)\b[^>]*/>|<title\b.*?(?:</title\s*>|(?=</head\s*>|<body\b)|$)"
    r"|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|$)",
    re.S | re.I,
)
TITLE = re.compile(r"<title\b[^>]*(?<!/)>(.*?)(?:</title\s*>|</head\s*>|<body\b|$)", re.S | re.I)
BREAKS = re.compile(
    r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|article|section|header|footer|nav|main|aside|pre|blockquote|form)\b[^>]*>",
    re.I,
)
TAGS = re.compile(r"</?[a-zA-Z!?][^>]*>")
LINKS = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)

# Content types that hold text, those of them with tags, and those that say nothing.
TEXT_TYPES = re.compile(r"text/|application/(?:[\w.-]+[+-])?(?:xml|json|javascript)$")
MARKUP_TYPES = re.compile(r".*(?:html|xml)")
UNKNOWN_TYPES = re.compile(r"[^/]*$|\*/\*$|(?:unknown|application)/unknown$")
BINARY = re.compile(rb"[\x00-\x08\x0b\x0e-\x1a\x1c-\x1f]")  # bytes that no text has
SNIFFED = 1445  # bytes looked at to tell text from other data

CHUNK = re.compile(rb"(?:\r?\n)?([0-9a-f]+)[ \t]*(?:;[^\n]*)?\r?\n", re.I)
PIECE = 1024  # compressed bytes read at once; a damaged piece is lost as a whole

HEADERS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))
DERIVED = T.StructType(
    [
        T.StructField("record_type", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("target_uri", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("block_digest", T.StringType()),
        T.StructField("source_headers", HEADERS),
        T.StructField("content", T.StringType()),
        T.StructField("record", T.BinaryType()),
    ]
)


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC headers carry it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers and body of a WARC record or HTTP message; lines that go on are joined.

    Headers are kept in order, repeated ones too.  Without an empty line all is head.
    """
    head, _, body = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    headers = []
    for line in lines[1:]:
        name, colon, value = line.partition(":")
        if colon:
            headers.append((name.strip(), value.strip()))
    return lines[0], headers, body


def first_values(headers: list[tuple[str, str]]) -> dict[str, str]:
    """The first value of each header by its name in lower case."""
    return {name.lower(): value for name, value in reversed(headers)}


def all_values(headers: list[tuple[str, str]], wanted: str) -> str:
    """The values of a header that holds a list, which may be spread over several lines."""
    return ",".join(value for name, value in headers if name.lower() == wanted)


def join_chunks(data: bytes) -> bytes | None:
    """The body sent in chunks, as far as it goes; None if ``data`` is not chunked."""
    found, size = [], CHUNK.match(data)
    while size:
        end = size.end() + int(size[1], 16)
        found.append(data[size.end() : end])
        size = CHUNK.match(data, end) if found[-1] else None
    return b"".join(found) if found else None


def inflate(data: bytes, wbits: int) -> bytes | None:
    """What one or more deflated streams hold, up to where they break off; None if nothing can be read."""
    found, stream = [], zlib.decompressobj(wbits)
    try:
        for start in range(0, len(data), PIECE):
            piece = data[start : start + PIECE]
            while piece:
                if stream.eof:
                    stream = zlib.decompressobj(wbits)
                found.append(stream.decompress(piece))
                piece = stream.unused_data
    except zlib.error:
        pass
    return b"".join(found) if found else None


def decompress(data: bytes, codec: str) -> bytes | None:
    """What a compressed stream holds, up to where it breaks off; None if nothing can be read."""
    found = bytearray()
    for step in (1 << 16, 1):  # a read that fails gives nothing, so the last bytes are read one by one
        stream = pa.CompressedInputStream(pa.BufferReader(data), codec)
        try:
            stream.read(len(found))
            while piece := stream.read(step):
                found += piece
            return bytes(found)
        except OSError:
            continue
    return bytes(found) or None


def undo_codings(data: bytes, codings: str) -> bytes | None:
    """The body before the ``codings`` that a header lists were applied; None if it cannot be read.

    Archives often keep the header of a coding that they have undone; such a body stays as it is.
    """
    for coding in reversed(codings.lower().split(",")):
        match coding.strip():
            case "" | "identity":
                found = data
            case "chunked":
                found = join_chunks(data)
            case "gzip" | "x-gzip":
                found = inflate(data, 31)
            case "deflate":  # with or without the zlib header
                found = inflate(data, 15) or inflate(data, -15)
            case "br":
                found = decompress(data, "brotli")
            case "zstd":
                found = decompress(data, "zstd")
            case _:
                found = None
        if found is None and BINARY.search(data[:SNIFFED]):
            return None
        data = data if found is None else found
    return data


def page_text(page: str) -> str:
    """Visible text of an HTML page, one line per block."""
    page = BREAKS.sub("\n", HIDDEN.sub(" ", page))
    lines = (" ".join(line.split()) for line in html.unescape(TAGS.sub("", page)).split("\n"))
    return "\n".join(line for line in lines if line)


def decode_text(body: bytes, content_type: str) -> str:
    """Text of a body in the character set that its header or its first bytes name, else UTF-8."""
    found = CHARSET.search(content_type.encode()) or CHARSET.search(body[:2048])
    try:
        return body.decode(found[1].decode() if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC/1.1 record; a header without a value is left out."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def derive(record: bytes) -> list[dict]:
    """The metadata and conversion records of one response record; none for any other record.

    Bodies that are no text, or whose content coding is unknown, have no conversion record.
    """
    version, warc, block = split_head(record)
    named = first_values(warc)
    if not version.startswith("WARC/") or named.get("warc-type", "").lower() != "response":
        return []
    length = named.get("content-length", "")
    block = block[: int(length)] if length.isdecimal() else block
    status, http, payload = split_head(block)
    http_named = first_values(http)
    whole = undo_codings(payload, all_values(http, "transfer-encoding"))
    payload = payload if whole is None else whole
    body = undo_codings(payload, all_values(http, "content-encoding"))
    media_type = (http_named.get("content-type") or named.get("warc-identified-payload-type", "")).split(";")[0].strip().lower()
    if UNKNOWN_TYPES.match(media_type):
        media_type = "" if BINARY.search((body or b"")[:SNIFFED]) else "text/html"
    has_text = body is not None and bool(TEXT_TYPES.match(media_type))
    has_tags = has_text and bool(MARKUP_TYPES.match(media_type))
    page = decode_text(body, http_named.get("content-type", "")) if has_text else ""
    title = TITLE.search(page) if has_tags else None
    links = [html.unescape(a or b or c) for a, b, c in LINKS.findall(HIDDEN.sub(" ", page))] if has_tags else []
    fields = [("http-status", status), ("title", " ".join(html.unescape(title[1]).split()) if title else "")]
    fields += [(f"http-{k.lower()}", v) for k, v in http] + [("outlink", link) for link in links]
    metadata = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields if v)

    source = named.get("warc-record-id", "")
    contents = [("metadata", metadata, "application/warc-fields")]
    if has_text:
        contents.append(("conversion", page_text(page) if has_tags else page, "text/plain; charset=utf-8"))
    made = []
    for kind, content, content_type in contents:
        data = content.encode("utf-8", "replace")
        # The id follows from the source, so that a task that runs again writes the same record.
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {source or digest(record)}")
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<urn:uuid:{name}>",
            "WARC-Refers-To": source,
            "WARC-Target-URI": named.get("warc-target-uri", ""),
            "WARC-Date": named.get("warc-date", ""),
            "WARC-Payload-Digest": named.get("warc-payload-digest") or digest(payload),
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
        }
        made.append(
            {
                "record_type": kind,
                "record_id": headers["WARC-Record-ID"],
                "refers_to": source or None,
                "target_uri": headers["WARC-Target-URI"] or None,
                "date": headers["WARC-Date"] or None,
                "block_digest": headers["WARC-Block-Digest"],
                "source_headers": warc,
                "content": content,
                "record": write_record(headers, data),
            }
        )
    return made


def derive_records(responses: DataFrame, key: str = "page_id") -> DataFrame:
    """Rows for each response record in ``responses(<key>, record)``: its metadata and, if it holds text, its conversion.

    Other columns are ignored.  Null, truncated-to-nothing and non-response records give no row;
    repeated rows give repeated records with the same ids.  Besides the derived record's bytes each
    row has its fields as columns and all WARC headers of the source record, in order.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, made = [], []
            for i, record in enumerate(batch["record"]):
                found = derive(record.as_py() or b"")
                rows += [i] * len(found)
                made += found
            columns = [pa.array([m[f.name] for m in made], types[f.name]) for f in DERIVED]
            yield pa.RecordBatch.from_arrays([batch[key].take(pa.array(rows, pa.int64())), *columns], [key, *DERIVED.names])

    pairs = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
    types = {f.name: pa.string() for f in DERIVED} | {"record": pa.binary(), "source_headers": pairs}
    schema = T.StructType([responses.schema[key], *DERIVED.fields])
    return responses.select(key, F.col("record").cast("binary").alias("record")).mapInArrow(convert, schema)
