"""Secret scan: find credentials in texts and confirm encoded ones by their structure.

Plain patterns find assignments (``password = ...``), access key ids and long
hexadecimal runs.  Longer base64 and hexadecimal runs, PEM blocks and signed
tokens are only candidates: each is decoded and reported only if the bytes
parse as a private key (nested lengths that add up) or the header of a signed
token names its algorithm.  Keys may be wrapped over lines, also inside string
literals, where a line end is written as a backslash and a letter.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.columns import text_function

ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
PEM = re.compile(r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----((?:[^-]|-(?!----))++)-----END \1-----")
PEM_HEADERS = re.compile(r"\s*((?:[A-Za-z][A-Za-z0-9-]*:[^\n]*\n\s*)*)")
WRITTEN_END = re.compile(r"\\{1,4}[nr]")
LITERAL_GAP = re.compile(r"""["'][\s+,\\]*["']""")
TOKEN_START = re.compile(r"eyJ[A-Za-z0-9_-]++")
TOKEN_REST = re.compile(r"\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
NEXT_LINE = re.compile(r"""[\x20\t]*(?:\r?\n|(?:\\{1,4}r)?\\{1,4}n)[\x20\t]*([A-Za-z0-9+/_-]+={0,2})""")
KEY_START = re.compile(r"M[A-P]|b3BlbnNzaC1rZXktdjE")  # base64 of a DER sequence or the OpenSSH mark
ONLY_HEX = re.compile(r"(?:[0-9A-Fa-f]{2})+")

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key_block", "key", "signed_token")

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
LONGEST_KEY = 1 << 16  # bytes, several times the largest in use
#: Starts of the object ids of password-based encryption, PKCS#5 and PKCS#12.
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH_MAGIC = b"openssh-key-v1\x00"


class Span(NamedTuple):
    """A secret's place in a text, in code points, end exclusive."""

    start: int
    kind: int
    end: int


def der_elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER elements that make up ``data``; None if the lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            size = length & 0x7F
            if size > 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size], "big"), at + size
        elif length == 0x80:
            return None
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """True if ``data`` is an OpenSSH key or the DER form of an RSA, EC or PKCS#8 private key, encrypted or not."""
    if data.startswith(OPENSSH_MAGIC):
        at = len(OPENSSH_MAGIC)
        for _ in range(3):  # cipher, key derivation and its options, each with its length before it
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 <= len(data) and 0 < int.from_bytes(data[at : at + 4], "big") < 16
    outer = der_elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = der_elements(outer[0][1])
    if inner and [tag for tag, _ in inner] == [SEQUENCE, OCTETS]:
        method = der_elements(inner[0][1])
        return bool(method) and method[0][0] == OBJECT_ID and method[0][1].startswith(PASSWORD_BASED)
    if not inner or inner[0] not in ((INTEGER, b"\x00"), (INTEGER, b"\x01")):
        return False
    tags = [tag for tag, _ in inner]
    if tags[1:3] == [SEQUENCE, OCTETS]:
        return der_elements(inner[1][1]) is not None
    return tags[1:2] == [OCTETS] or len(tags) >= 9 and set(tags[:9]) == {INTEGER}


def decoded(text: str) -> bytes:
    """The bytes of a base64 text of either alphabet, white space and padding optional; empty if it isn't one."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_key_block(body: str) -> bool:
    """True if what stands between the BEGIN and END lines is a private key, in plain or encrypted form."""
    body = LITERAL_GAP.sub("\n", WRITTEN_END.sub("\n", body))
    headers = PEM_HEADERS.match(body)
    data = decoded(body[headers.end() :])
    if "ENCRYPTED" in headers[1] and "DEK-Info:" in headers[1]:
        return len(data) >= 40 and len(data) % 8 == 0  # nothing but whole cipher blocks to see
    return is_private_key(data)


def key_size(start: bytes) -> int:
    """Bytes of the key that begins with ``start``, as its DER length says, or the most that any key has."""
    if start[:1] == b"\x30" and start[1] <= 0x82 and start[1] != 0x80:
        size = max(start[1] - 0x80, 0)
        return 2 + size + (int.from_bytes(start[2 : 2 + size], "big") if size else start[1])
    return LONGEST_KEY


def wrapped_key_end(text: str, first: re.Match) -> int | None:
    """Where the private key ends whose base64 lines begin with ``first``; None if they hold none."""
    lines, ends = [first[0]], [first.end()]
    width, wanted = len(first[0]), key_size(decoded(first[0][:8]))
    while len(lines[-1]) == width and len(lines) * width * 3 // 4 < wanted:
        following = NEXT_LINE.match(text, ends[-1])
        if not following or len(following[1]) > width:
            break
        lines.append(following[1])
        ends.append(following.end())
    for n in (len(lines), len(lines) - 1):  # the last may be a word of the text after the key
        if n and is_private_key(decoded("".join(lines[:n]))):
            return ends[n - 1]
    return None


def is_signed_token(token: str) -> bool:
    """True if the first part is a JSON header that names an algorithm and the second is JSON too."""
    try:
        header, claims = (json.loads(decoded(part)) for part in token.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def pattern_spans(text: str) -> list[Span]:
    """Assignments, access key ids and hexadecimal runs that are long enough, in text order."""
    found = []
    if ":" in text or "=" in text:
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def confirmed_spans(text: str) -> list[Span]:
    """Encoded private keys and signed tokens whose decoded structure holds."""
    found = []
    if "PRIVATE KEY-----" in text:
        found += [Span(m.start(), 3, m.end()) for m in PEM.finditer(text) if is_key_block(m[2])]
    blocks, at = list(found), 0
    for m in ENCODED.finditer(text):
        if m.start() < at or any(block.start < m.start() < block.end for block in blocks):
            continue
        end = wrapped_key_end(text, m) if KEY_START.match(m[0]) else None
        if end is None and ONLY_HEX.fullmatch(m[0]) and is_private_key(bytes.fromhex(m[0])):
            end = m.end()
        if end is not None:
            found.append(Span(m.start(), 4, end))
            at = end
    at = 0
    while start := TOKEN_START.search(text, at):
        # Nothing within a run can begin a token that its start doesn't.
        rest = TOKEN_REST.match(text, start.end())
        at = (rest or start).end()
        if rest and is_signed_token(text[start.start() : at]):
            found.append(Span(start.start(), 5, at))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan(text: str) -> tuple[int, int, int, str, str]:
    """Counts of the pattern kinds, a digest of their spans, and all spans."""
    plain = pattern_spans(text)
    counts = [sum(s.kind == kind for s in plain) for kind in range(3)]
    digest = hashlib.sha256(listed(plain).encode()).hexdigest()
    return *counts, digest, listed(sorted(plain + confirmed_spans(text)))


def redact(text: str, mark: str = "[REDACTED]") -> str:
    """``text`` with every secret, and what overlaps it, replaced by ``mark``."""
    kept, at = [], 0
    for start, _, end in sorted(pattern_spans(text) + confirmed_spans(text)):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each row of ``docs`` (doc_id, text): one row per input row.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the spans
    of these three kinds) and spans (``kind:start:end`` of every secret, comma
    joined, by start; empty if none).  A NULL text counts as an empty one;
    repeated rows each get their row; other columns are ignored.
    """
    scanned = text_function(
        "struct<n_assign: bigint, n_access: bigint, n_hex: bigint, base_sha256: string, spans: string>",
        lambda: scan,
    )
    return docs.select("doc_id", scanned(F.col("text")).alias("found")).select("doc_id", "found.*")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets replaced in ``text``; n_chars follows the new text, NULL texts stay NULL."""
    clean = text_function("string", lambda: redact)
    text = F.when(F.col("text").isNotNull(), clean(F.col("text")))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
