"""Secret scan with structural confirmation.

Patterns find assignments, access-key ids and long hex runs. Beyond them, every
long base64 or hex run is decoded, and only what parses as a key or a signed
token is reported: DER private keys whose nested lengths fit, OpenSSH key blobs
whose length-prefixed fields fit, and tokens whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table

BASE_KINDS = ("assign", "access", "hex")
CONFIRMED_KINDS = ("der_key", "openssh_key", "signed_token")
KINDS = BASE_KINDS + CONFIRMED_KINDS

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Between base64 lines: a line break with an indent, comment marks or quotes of a string that
# goes on in the next line, or a break that a string escapes as \n or \r\n.
BREAK = (
    r"""(?:(?:\\+r)?(?:\\+n)?["']?[ \t]*[+,;.\\]?[ \t]*\r?\n[ \t]*(?:[#*;>%]+[ \t]*|//+[ \t]+|--+[ \t]+)?["']?"""
    r"""|(?:\\+r)?\\+n[ \t]*)"""
)
BREAKS = re.compile(BREAK)


def _key_text(letters: str) -> tuple[re.Pattern, re.Pattern]:
    """Base64 over one or more full lines, or one long run, that starts as a key does; and its short last line."""
    # The first letter comes before the checks of what is around it, since that is fast to search for.
    start = rf"[Mb](?:(?<=\\n[Mb])|(?<![{letters}][Mb]))(?:(?<=M)[A-P]|(?<=b)3Bl)"
    lines = rf"(?:[{letters}]{{56,74}}{BREAK}(?:[{letters}]{{60,76}}{BREAK})*)?"
    return (
        re.compile(rf"{start}{lines}[{letters}]{{28,}}={{0,2}}"),
        re.compile(rf"{BREAK}(?!--)[{letters}]{{1,31}}={{0,2}}(?![{letters}])"),
    )


BASE64 = (_key_text("A-Za-z0-9+/"), _key_text("A-Za-z0-9_-"))
PASSWORD_SCHEMES = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))  # PKCS #5 and #12
HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")


def _der_field(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """(tag, start, stop) of the field at ``at``; None if it doesn't fit before ``end``."""
    if at + 2 > end:
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length > 127:
        width = length - 128
        if not 1 <= width <= 4 or at + width > end:
            return None
        length, at = int.from_bytes(data[at : at + width], "big"), at + width
    return (tag, at, at + length) if at + length <= end else None


def _der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the fields of a DER sequence that fills ``data``; None if lengths don't fit."""
    outer = _der_field(data, 0, len(data))
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return None
    fields, at = [], outer[1]
    while at < outer[2]:
        field = _der_field(data, at, outer[2])
        if field is None:
            return None
        fields.append((field[0], data[field[1] : field[2]]))
        at = field[2]
    return fields


def is_der_private_key(data: bytes) -> bool:
    """Whether ``data`` is a DER private key: RSA, DSA, elliptic curve or PKCS #8, encrypted or not."""
    fields = _der_fields(data)
    if fields is None or len(fields) < 2:
        return False
    tags = [tag for tag, _ in fields]
    if tags == [0x30, 0x04]:  # a password scheme, then the encrypted key
        scheme = _der_field(fields[0][1], 0, len(fields[0][1]))
        return scheme is not None and scheme[0] == 0x06 and fields[0][1][scheme[1] :].startswith(PASSWORD_SCHEMES)
    if tags[0] != 0x02 or fields[0][1] not in (b"\x00", b"\x01"):
        return False
    if tags[1] == 0x30:  # algorithm, then the key itself
        algorithm = _der_field(fields[1][1], 0, len(fields[1][1]))
        return algorithm is not None and algorithm[0] == 0x06 and tags[2:3] == [0x04]
    if tags[1] == 0x04:  # an elliptic-curve scalar
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 16
    if tags == [0x02] * 6:  # the numbers of a DSA key: a long prime, a shorter one, and so on
        return len(fields[1][1]) >= 64 and len(fields[2][1]) >= 20
    return len(fields) >= 9 and set(tags[:9]) == {0x02}  # the nine numbers of an RSA key


def is_openssh_private_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private-key blob with fitting field lengths."""
    magic = b"openssh-key-v1\x00"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        if at + 4 > len(data):
            return False
    return int.from_bytes(data[at : at + 4], "big") >= 1


def is_signed_token(token: str) -> bool:
    """Whether the first part of ``token`` decodes to a header that names an algorithm."""
    head = token.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _key_kind(data: bytes) -> str | None:
    if is_der_private_key(data):
        return "der_key"
    return "openssh_key" if is_openssh_private_key(data) else None


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in ``text``, by start and then kind; end exclusive."""
    text = text or ""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    keys = set()
    for lines, last_line in BASE64:
        at = 0
        while m := lines.search(text, at):
            tail = last_line.match(text, m.end()) if "=" not in m[0] else None
            at = tail.end() if tail else m.end()
            for end in dict.fromkeys((at, m.end())):
                body = BREAKS.sub("", text[m.start() : end]).rstrip("=")
                try:
                    kind = _key_kind(base64.b64decode(body + "=" * (-len(body) % 4), b"-_" if "-" in body or "_" in body else None))
                except binascii.Error:
                    continue
                if kind:
                    keys.add((m.start(), end, kind))
                    break
    found += keys
    for m in HEX_BYTES.finditer(text):
        if kind := _key_kind(bytes.fromhex(m[0])):
            found.append((*m.span(), kind))
    if "eyJ" in text:
        found += [(*m.span(), "signed_token") for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


SPANS = "array<struct<start:int,end:int,kind:string>>"


def secret_spans(text: Column | str) -> Column:
    """Secret spans of a text column (code points, end exclusive); null texts count as empty."""

    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = (find_secrets(t) for t in batch)
            yield pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in f] for f in found], dtype=object)

    return spans(text)


def redact(text: str | None) -> str | None:
    """``text`` with each secret, overlapping ones together, replaced by ``[SECRET]``."""
    out, done = [], 0
    merged: list[list[int]] = []
    for start, end, _ in find_secrets(text):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    if not merged:
        return text
    for start, end in merged:
        out += [text[done:start], "[SECRET]"]
        done = end
    return "".join(out) + text[done:]


def redacted(text: Column | str) -> Column:
    """A text column without its secrets; nulls stay null."""

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            for at in range(0, len(batch), 1000):  # returned at once to free their memory
                yield pd.Series([redact(t) for t in batch.iloc[at : at + 1000]], dtype=object)

    return clean(text)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row; texts without secrets, empty and null ones have no spans."""
    return documents.select("doc_id", secret_spans("text").alias("spans"))


def span_digests(scanned: DataFrame) -> DataFrame:
    """Counts per pattern, all spans as text, and a hash over those of the patterns."""

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [number(kind) for kind in BASE_KINDS]
    return scanned.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document as counts, spans and a digest."""
    return span_digests(scan_secrets(read_table(spark, folder, "documents")))
