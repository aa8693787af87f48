"""Parse and serialize WARC records (ISO 28500), and decode the HTTP responses they contain."""

import base64
import codecs
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = "\r\n\r\n"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHARSET_SNIFF_BYTES = 1024
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A parsed WARC record or HTTP response: a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes
    by_name: Mapping[str, str]

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self.by_name.get(name.lower())


def _parse_message(data: bytes, protocol: str) -> Message:
    if not data.startswith(f"{protocol}/".encode()) or not (
        separator := _BLANK_LINE.search(data)
    ):
        raise MalformedRecordError(f"no {protocol} header")
    first_line, *lines = (
        _HEADER_CONTINUATION.sub(
            " ", data[: separator.start()].decode(errors="replace")
        )
        .replace("\r", "")
        .split("\n")
    )
    fields = [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    return Message(
        first_line,
        fields,
        data[separator.end() :],
        {name.lower(): value for name, value in reversed(fields)},
    )


def _parse_content_length(header: Message) -> int:
    if not re.fullmatch("[0-9]{1,18}", length := header.get("Content-Length") or ""):
        raise MalformedRecordError("no valid Content-Length")
    return int(length)


def parse_record(data: bytes) -> Message:
    """Parse a WARC record into a message whose body is the record's content block."""
    record = _parse_message(data, "WARC")
    if len(record.body) < (length := _parse_content_length(record)):
        raise MalformedRecordError("the block is shorter than its Content-Length")
    return Message(
        record.first_line, record.fields, record.body[:length], record.by_name
    )


def split_records(stream: BinaryIO, max_bytes: int) -> Iterator[bytes]:
    """Yield each record in a WARC stream. Blocks are read by Content-Length, so they may contain arbitrary bytes."""
    while line := stream.readline(max_bytes):
        if not line.strip():
            continue
        header = bytearray(line)
        while line.strip() and len(header) <= max_bytes:
            header += (line := stream.readline(max_bytes))
        if (
            length := _parse_content_length(_parse_message(bytes(header), "WARC"))
        ) > max_bytes:
            raise MalformedRecordError(f"a record of more than {max_bytes} bytes")
        yield bytes(header) + stream.read(length) + RECORD_END.encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(
        [("\r\n".join(lines) + RECORD_END).encode(), block, RECORD_END.encode()]
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with an algorithm prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a Base32 or hex digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def parse_response(block: bytes) -> Message:
    """Parse an HTTP response without decoding its body."""
    return _parse_message(block, "HTTP")


def dechunk_body(response: Message) -> bytes:
    """Remove chunked transfer encoding from the body. Some crawlers dechunk the body but leave the header in place."""
    if "chunked" not in (response.get("Transfer-Encoding") or "").lower():
        return response.body
    stream, chunks = io.BytesIO(response.body), []
    while size_match := re.fullmatch(
        rb"([0-9a-fA-F]{1,8})(?:;.*)?\s*", stream.readline()
    ):
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else response.body


def decode_text(response: Message, max_bytes: int) -> str:
    """Decode the body using the charset declared by its BOM, Content-Type header or markup, defaulting to UTF-8."""
    content = _decompress(
        dechunk_body(response),
        (response.get("Content-Encoding") or "identity").lower(),
        max_bytes,
    )
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET.search(
        (response.get("Content-Type") or "").encode()
        + b" "
        + content[:_CHARSET_SNIFF_BYTES]
    )
    if (
        charset_match
        and charset_match[1].lower() != b"utf-8"
        and not content.startswith(codecs.BOM_UTF8)
    ):
        try:
            # Round-trip through UTF-8 because some codecs can produce lone surrogates.
            return (
                content.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            return content.decode(errors="replace")
    return content.removeprefix(codecs.BOM_UTF8).decode(errors="replace")


def _decompress(content: bytes, encoding: str, max_bytes: int) -> bytes:
    if encoding == "identity" or not content:
        return content
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unsupported Content-Encoding {encoding}")
    has_header = (
        content[0] == 0x1F
        or int.from_bytes(content[:2]) % 31 == 0
        and content[0] & 0x0F == 8
    )
    decompressor = zlib.decompressobj(
        32 + zlib.MAX_WBITS if has_header else -zlib.MAX_WBITS
    )
    try:
        decompressed = decompressor.decompress(content, max_bytes + 1)
    except zlib.error as error:
        raise MalformedRecordError(f"the body is not valid {encoding}") from error
    if len(decompressed) > max_bytes:
        raise MalformedRecordError(f"the body expands to more than {max_bytes} bytes")
    return decompressed
