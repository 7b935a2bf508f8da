"""Finding credentials in texts, also under layers of encoding.

Three kinds are looked for: ``assign`` (a value given to a name such as password
or api_key), ``access`` (cloud access key ids) and ``hex`` (long runs of
hexadecimal digits). A worklist then unwraps what a text carries encoded: URL
escapes, Unicode escapes, base64, and gzip or zlib data inside base64. Each
decoded layer is scanned with the same patterns and searched for further layers
until nothing new comes out. A layer is not entered again where it comes from the
same characters, so encodings that decode to themselves end. Positions in a layer are mapped back to
the characters of the original text that produced them; what was compressed maps
to its whole encoded run.

Compressed data is unpacked piece by piece, cut at line ends and at blanks that cannot
stand between a name and its value. Data without such places is cut every 16 MB, and the
next piece repeats the end of the last one, so a secret across the cut is found. Memory
thus doesn't follow the unpacked size. Of base64 inside compressed data that is itself
compressed, the first 16 MB of the encoded run are unpacked.

Edge cases: a null text is scanned as an empty one; a span found in several layers
is reported once. Decoded bytes that are not UTF-8 count as replacement characters.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import string
import zlib
from array import array
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kahu.llm.texts import one_by_one, pick, scan_texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
# A cheap test of a whole text before the slower pattern runs over it.
NAMES = (b"passw", b"secret", b"token", b"api_key", b"apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Escapes are undone in whole runs of printable ASCII, so a secret around them stays in one piece.
RUN = re.compile(r"[!-~]+")
URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Unpacked at a time, held at most, and repeated behind a cut through unbroken data.
PIECE = 1 << 20
LONGEST = 16 * PIECE
REPEATED = 4096
BLANKS = re.compile(rb"\x20{2,}")
BASE64_BYTES = string.ascii_letters.encode() + string.digits.encode() + b"+/_-"
# All up to the last place where no secret can be cut in two.
WHOLE = re.compile(rb".*(?:\n|(?<![\x20:=])\x20(?=[^\x20:=]))", re.DOTALL)
INVALID = re.compile("[\udc80-\udcff]")

RESULT = "base array<struct<kind: string, start: bigint, end: bigint>>, spans array<struct<kind: string, start: bigint, end: bigint>>"


def matches(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind number, end) of each secret written plainly in a text."""
    low = text.encode().lower()
    if any(name in low for name in NAMES):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                yield m.start(), 0, m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= 16:
            yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


class Layer:
    """A decoded text, and for each of its characters the original range it came from."""

    def __init__(self, text: str, starts: list[int] | range, ends: list[int] | range):
        self.text, self.starts, self.ends = text, starts, ends

    def original(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]

    def key(self) -> bytes:
        """Equal for layers with the same text from the same places."""
        content = hashlib.blake2b(self.text.encode(), digest_size=16)
        content.update(array("q", self.starts).tobytes())
        content.update(array("q", self.ends).tobytes())
        return content.digest()


class PackedLayer(Layer):
    """A text out of compressed data: all of it comes from one range, so characters need no places of their own."""

    def __init__(self, text: str, start: int, end: int):
        super().__init__(text, [start], [end])

    def original(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[0], self.ends[0]

    def inner(self, text: str) -> Layer:
        return PackedLayer(text, self.starts[0], self.ends[0])


def from_bytes(parent: Layer, data: bytes, begins: list[int], ends: list[int]) -> Iterator[Layer]:
    """A layer from bytes whose sources are positions in the parent."""
    if not data:
        return
    text = data.decode(errors="surrogateescape")
    starts, stops, at = [], [], 0
    for c in text:
        size = 1 if c < "\x80" or "\udc80" <= c <= "\udcff" else len(c.encode())
        starts.append(parent.starts[begins[at]])
        stops.append(parent.ends[ends[at + size - 1] - 1])
        at += size
    yield Layer(INVALID.sub("\ufffd", text), starts, stops)


def unescaped(token: str, start: int, escape: re.Pattern) -> tuple[list[int], list[int], list[int]]:
    """The codes a run stands for once its escapes are undone, and the range each came from."""
    codes, begins, ends, i = [], [], [], 0
    while i < len(token):
        m = escape.match(token, i)
        codes.append(int(m[1], 16) if m else ord(token[i]))
        begins.append(start + i)
        i = m.end() if m else i + 1
        ends.append(start + i)
    return codes, begins, ends


def character(code: int) -> str:
    """The character of a Unicode escape; halves of surrogate pairs become replacement characters."""
    return "\ufffd" if 0xD800 <= code < 0xE000 else chr(code)


def url_layer(parent: Layer, start: int, token: str) -> Iterator[Layer]:
    if isinstance(parent, PackedLayer):
        yield parent.inner(unquote_to_bytes(token).decode(errors="replace"))
        return
    codes, begins, ends = unescaped(token, start, URL_ESCAPE)
    yield from from_bytes(parent, bytes(codes), begins, ends)


def unicode_layer(parent: Layer, start: int, token: str) -> Iterator[Layer]:
    if isinstance(parent, PackedLayer):
        yield parent.inner(UNICODE_ESCAPE.sub(lambda m: character(int(m[1], 16)), token))
        return
    codes, begins, ends = unescaped(token, start, UNICODE_ESCAPE)
    yield Layer("".join(map(character, codes)), [parent.starts[a] for a in begins], [parent.ends[b - 1] for b in ends])


def unpacked(data: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data in pieces that cut no secret; nothing if it is not such data.

    Blanks in a row become one, since any number may stand between a name and its value.
    """
    unpack, rest = zlib.decompressobj(wbits=47), b""
    try:
        while not unpack.eof:
            part = unpack.decompress(data, PIECE)
            if not part:
                break
            data, old = unpack.unconsumed_tail, max(0, len(rest) - 2)
            rest += BLANKS.sub(b" ", part)
            if whole := WHOLE.match(rest, old):
                yield rest[: whole.end()]
                rest = rest[whole.end() :]
            elif len(rest) >= LONGEST:
                yield rest
                # Base64 is read four characters at a time, from where its run starts.
                run = len(rest.rstrip(BASE64_BYTES))
                cut = len(rest) - REPEATED
                rest = rest[cut - max(0, cut - run) % 4 :]
    except zlib.error:
        pass
    if rest:
        yield rest


def base64_layers(parent: Layer, start: int, token: str) -> Iterator[Layer]:
    body = token.rstrip("=")
    body = body[: len(body) - (len(body) % 4 == 1)]
    try:
        data = base64.b64decode(body.replace("-", "+").replace("_", "/") + "=" * (-len(body) % 4))
    except binascii.Error:
        return
    if data[:2] in (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"):
        a, b = parent.original(start, start + len(token))
        for piece in unpacked(data):
            yield PackedLayer(piece.decode(errors="replace"), a, b)
        return
    if isinstance(parent, PackedLayer):
        yield parent.inner(data.decode(errors="replace"))
        return
    # Byte k comes from bits 8k to 8k + 7, which lie in characters of six bits each.
    yield from from_bytes(
        parent,
        data,
        [start + 8 * k // 6 for k in range(len(data))],
        [start + (8 * k + 7) // 6 + 1 for k in range(len(data))],
    )


def inner_layers(layer: Layer) -> Iterator[Layer]:
    text = layer.text
    for mark, escape, decode in (("%", URL_ESCAPE, url_layer), ("\\u", UNICODE_ESCAPE, unicode_layer)):
        if mark in text and escape.search(text):
            for m in RUN.finditer(text):
                if escape.search(m[0]):
                    yield from decode(layer, m.start(), m[0])
    for m in BASE64.finditer(text):
        yield from base64_layers(layer, m.start(), m[0])


def secrets(text: str | None) -> tuple[list, list]:
    """(secrets written plainly, all secrets), each as sorted (start, kind number, end)."""
    text = text or ""
    base = sorted(matches(text))
    found, seen = set(base), set()
    open_layers = [inner_layers(Layer(text, range(len(text)), range(1, len(text) + 1)))]
    while open_layers:
        layer = next(open_layers[-1], None)
        if layer is None:
            open_layers.pop()
        elif (key := layer.key()) not in seen:
            seen.add(key)
            for start, kind, end in matches(layer.text):
                a, b = layer.original(start, end)
                found.add((a, kind, b))
            open_layers.append(inner_layers(layer))
    return base, sorted(found)


def make_scan():
    def as_rows(spans: list) -> list[dict]:
        return [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in spans]

    def scan(text: str | None) -> dict:
        base, spans = secrets(text)
        return {"base": as_rows(base), "spans": as_rows(spans)}

    return one_by_one(scan)


def listed(spans: F.Column) -> F.Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: F.Column, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: how many plain secrets of each kind, their digest, and every span found."""
    found = scan_texts(pick(docs, "doc_id", "text"), "text", make_scan, RESULT, "found")
    base, spans = F.col("found.base"), F.col("found.spans")
    return found.select(
        "doc_id",
        *[count_kind(base, kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        (F.size(spans) - F.size(base)).cast("bigint").alias("n_encoded"),
    )
