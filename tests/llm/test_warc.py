import base64
import gzip
import hashlib
import re
import zlib

import pyarrow as pa
import pytest

from planlake.llm.warc import derive, derive_records, split_head

PAGE = (
    '<html><head><title>A &amp; B</title><style>p{x}</style></head><body><!-- no --><p>One <b>two</b></p>'
    '<script>var t="</p>";</script><ul><li><a href="/x?a=1&amp;b=2">three</a></li></ul>1 &lt; 2 é</body></html>'
).encode()


def response(page=PAGE, record_id="<urn:uuid:1>", kind="response"):
    """A made-up response record."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Long: a\r\n b\r\n\r\n" + page
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\n"
    head += f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:GIVEN\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


def test_both_records_round_trip(spark):
    rows = [(1, response(), "x"), (2, None, "x"), (3, b"", "x"), (4, response(kind="request"), "x"), (5, b"junk", "x")]
    rows += [(6, response(b"", "<urn:uuid:6>"), "x"), (7, response(b"<p>" + b"long " * 200_000, "<urn:uuid:7>"), "x"), rows[0]]
    got = derive_records(spark.createDataFrame(rows, "page_id long, record binary, record_id string")).collect()
    assert sorted((r.page_id, r.record_type) for r in got) == sorted(
        (i, t) for i in (1, 1, 6, 7) for t in ("conversion", "metadata")
    )
    text = {(r.page_id, r.record_type): r for r in got}
    assert text[1, "conversion"].content == "One two\nthree\n1 < 2 é"
    assert "title: A & B\r\n" in text[1, "metadata"].content and "outlink: /x?a=1&b=2\r\n" in text[1, "metadata"].content
    assert "http-x-long: a b\r\n" in text[1, "metadata"].content
    assert len(text[7, "conversion"].content) == 999_999 and text[6, "conversion"].content == ""
    assert len({r.record_id for r in got}) == 6
    for r in got:
        version, headers, block = split_head(bytes(r.record))
        assert len(headers) == len(dict(headers))
        headers = dict(headers)
        block = block[: int(headers["Content-Length"])]
        assert version == "WARC/1.1" and block.decode() == r.content and bytes(r.record).endswith(block + b"\r\n\r\n")
        assert headers["WARC-Refers-To"] == r.refers_to == f"<urn:uuid:{r.page_id}>"
        assert headers["WARC-Payload-Digest"] == "sha1:GIVEN" == dict(r.source_headers)["WARC-Payload-Digest"]
        assert headers["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", headers["WARC-Record-ID"])


def derived(body, *headers):
    """Content by record type for a made-up response with these HTTP headers."""
    http = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    return {r["record_type"]: r["content"] for r in derive(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n" + http)}


def chunked(body, size=50):
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;a=b\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def brotli(body):
    return pa.Codec("brotli").compress(body, asbytes=True)


@pytest.mark.parametrize(
    "body, headers",
    [
        (gzip.compress(PAGE), ["Content-Encoding: gzip"]),
        (gzip.compress(PAGE[:90]) + gzip.compress(PAGE[90:]), ["Content-Encoding: x-gzip"]),
        (zlib.compress(PAGE), ["Content-Encoding: deflate"]),
        (zlib.compress(PAGE)[2:-4], ["Content-Encoding: deflate"]),
        (brotli(PAGE), ["Content-Encoding: br"]),
        (pa.Codec("zstd").compress(PAGE, asbytes=True), ["Content-Encoding: zstd"]),
        (chunked(PAGE), ["Transfer-Encoding: chunked"]),
        (chunked(brotli(gzip.compress(PAGE))), ["transfer-encoding: Chunked", "content-encoding: gzip, br"]),
        (chunked(gzip.compress(PAGE)), ["Transfer-Encoding: gzip, chunked"]),
        (PAGE, ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]),
        (PAGE, ["Content-Encoding: br"]),
    ],
)
def test_codings_are_undone(body, headers):
    for kind in (["Content-Type: text/html; charset=utf-8"], []):
        got = derived(body, *kind, *headers)
        assert got["conversion"] == "One two\nthree\n1 < 2 é"
        assert "title: A & B\r\n" in got["metadata"] and "outlink: /x?a=1&b=2\r\n" in got["metadata"]


@pytest.mark.parametrize("pack, name", [(gzip.compress, "gzip"), (brotli, "br")])
def test_cut_off_bodies_keep_their_start(pack, name):
    words = " ".join(hashlib.md5(b"%d" % i).hexdigest() for i in range(9000))
    packed = pack(words.encode())
    got = derived(packed[: len(packed) // 2], "Content-Type: text/html", f"Content-Encoding: {name}")["conversion"]
    assert words.startswith(got) and len(got) > 0.4 * len(words)


def test_only_text_is_converted():
    image = b"\x89PNG\r\n\x1a\n\x00\x00\x00\rIHDR<a href='/x'>"
    for headers in (["Content-Type: image/png"], [], ["Content-Type: image/png", "Transfer-Encoding: chunked"]):
        got = derived(image, *headers)
        assert set(got) == {"metadata"} and "outlink" not in got["metadata"] and "http-status" in got["metadata"]
    assert set(derived(image, "Content-Type: text/html", "Content-Encoding: compress")) == {"metadata"}
    assert derived(b"a <b> c\n  d", "Content-Type: text/plain")["conversion"] == "a <b> c\n  d"
    assert derived(gzip.compress(b""), "Content-Type: text/html", "Content-Encoding: gzip")["conversion"] == ""


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><meta charset=utf-8><title>T</title><style>p{x}</style><body>one<p><a href=/x>two</a>",
        "<head><title>T</title><link href=a><script>var a</script><p>one</p><a href=/x>two</a>",
        "<head><title>T</head><body>one<p><a href=/x>two</a>",
        '<title>T</title><svg class="a"/>one<br><svg/><a href=/x>two</a><svg><path d="M0"/>no</svg>',
    ],
)
def test_open_heads_and_empty_drawings_hide_nothing_else(page):
    got = derived(page.encode(), "Content-Type: text/html")
    assert got["conversion"] == "one\ntwo"
    assert "title: T\r\n" in got["metadata"] and "outlink: /x\r\n" in got["metadata"]


def test_repeated_headers_are_kept(spark):
    record = response().replace(b"WARC-Date:", b"WARC-Concurrent-To: <urn:a>\r\nWARC-Concurrent-To: <urn:b>\r\nWARC-Date:")
    record = record.replace(b"X-Long:", b"Set-Cookie: a=1\r\nset-cookie: b=2\r\nX-Long:").replace(b"Content-Length: ", b"X-Length: ")
    for r in derive_records(spark.createDataFrame([(1, record)], "page_id long, record binary")).collect():
        assert [h.value for h in r.source_headers if h.name == "WARC-Concurrent-To"] == ["<urn:a>", "<urn:b>"]
        if r.record_type == "metadata":
            assert "http-set-cookie: a=1\r\nhttp-set-cookie: b=2\r\n" in r.content
