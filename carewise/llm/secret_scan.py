"""Find credentials in texts, and confirm candidates by their structure.

Three kinds are found by their form alone: values assigned to names such as
``password`` (``assign``), access key ids (``access``) and long hexadecimal
strings (``hex``). Longer encoded strings are reported only if decoding them
shows a key: ``jwt`` if the header of a signed token decodes to JSON that names
an algorithm, ``key`` if base64 or hexadecimal content is a private key, in DER
with nested lengths that add up or in OpenSSH's own format. The lengths at the
beginning of a key tell where it ends, so its lines may be of any length,
indented, quoted or joined by escaped line breaks. Public keys are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from carewise.llm.common import Span, join_spans, map_texts, merged, rewrite_texts, sha256_hex

KINDS = {"assign": 0, "access": 1, "hex": 2, "jwt": 3, "key": 4}
BASE_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# Base64 or hexadecimal digits, in one piece or in lines of which only the last is short.
_ENCODED = re.compile(
    r"[A-Za-z0-9+/_-]{40,}={0,2}(?:\r?\n[A-Za-z0-9+/]{40,}={0,2})*(?:\r?\n[A-Za-z0-9+/]+={0,2}(?=\r?\n|$))?"
)
_KEY_START = re.compile(r"M[A-P][A-Za-z0-9+/_-]{2}|b3BlbnNzaC1rZXk")
_WITHIN_WORD = re.compile(r"(?<=[A-Za-z0-9+/_])(?<!\\[nrt])")  # a key begins a word, or follows an escaped line break
_PIECE = re.compile(r"[A-Za-z0-9+/_-]+")
# What may stand between the lines of a key: space, escaped line breaks, quotes, and marks of comments or joined strings.
_BREAK = re.compile(r"""(?:\\+[nrt]?|[\s"',#*>|]|(?<=[\s"'])(?://|\+)(?=[\s"']))+""")
_KEY_END = re.compile(r"={0,2}(?![A-Za-z0-9+/_=])")
_DIGITS = bytes(0x78 if chr(b) in "0123456789abcdef" else 0x20 for b in range(256))
_ENCODING = bytes(0x78 if b < 0x80 and (chr(b).isalnum() or chr(b) in "+/_-") else 0x20 for b in range(256))


def find_secrets(text: str | None) -> list[Span]:
    """(kind, start, end) of every secret, in characters; kinds are searched independently of each other."""
    if not text:
        return []
    spans = []
    if (":" in text or "=" in text) and _NAMES.search(text):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    raw = text.encode()
    if b"x" * 24 in raw.translate(_DIGITS):
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        spans += [("jwt", *m.span()) for m in _SIGNED_TOKEN.finditer(text) if _is_token_header(m[0].split(".")[0])]
    keys = _find_keys(text)
    spans += [("key", *k) for k in keys]
    if b"x" * 40 in raw.translate(_ENCODING):
        for m in _ENCODED.finditer(text):
            # The short line after the digits may belong to the text instead.
            lengths = {len(m[0]), len(m[0].rpartition("\n")[0].rstrip("\r")) or len(m[0])}
            whole = [n for n in sorted(lengths, reverse=True) if _holds_key(m[0][:n])]
            if whole and not any(a < m.start() + whole[0] and m.start() < b for a, b in keys):
                spans.append(("key", m.start(), m.start() + whole[0]))
    return spans


def _find_keys(text: str) -> list[tuple[int, int]]:
    """(start, end) of keys in base64, however their lines are divided."""
    out, free, no_key = [], 0, None
    for m in _KEY_START.finditer(text):
        start = m.start()
        # Where the last text that was no key comes again, as in repeated lines, it is still none.
        if start < free or _WITHIN_WORD.match(text, start) or (no_key and text.startswith(no_key, start)):
            continue
        end, read = _key_end(text, start)
        if end:
            out.append((start, end))
            free = end
        else:
            no_key = text[start:read]
    return out


def _key_end(text: str, start: int) -> tuple[int | None, int]:
    """Where the key that begins at ``start`` ends, or None if there is none, and how far that was read.

    No more is read than what the part before calls for, so text that only
    looks like the beginning of a key is left after a few characters.
    """
    size, data, digits, at = 6, b"", "", start
    while len(data) < size:
        if size > len(text) - start:
            return None, start  # for want of text, whatever it says
        pieces, missing = [digits], -(-size * 8 // 6) - len(digits)
        while missing:
            piece = _PIECE.match(text, at, at + missing)
            if piece:
                pieces.append(piece[0])
                missing -= len(piece[0])
                at = piece.end()
            elif gap := _BREAK.match(text, at):
                at = gap.end()
            else:
                return None, at + 2
        digits = "".join(pieces)
        data = _from_base64(digits) or b""
        if len(data) < size:
            return None, at
        size = _der_size(data) if data[:1] == b"\x30" else _openssh_size(data)
    end = _KEY_END.match(text, at)
    if end and len(data) == size and (data[:1] == b"o" or _is_private_key(data)):
        return end.end(), end.end()
    return None, at + 3


def _der_size(data: bytes) -> int:
    """How many bytes a DER key that begins with ``data`` has, or has at least; 0 if it can't be a private key.

    Its first element is a version number of one byte, or the algorithm that encrypts the key.
    """
    at, end = _content(data, 0)
    for place in range(10):
        if at >= end or end <= len(data):
            return end
        if place == 0 and data[at : at + 1] not in (b"", b"\x02", b"\x30"):
            return 0
        if at + 6 > len(data):
            return min(end, at + 6)
        start, after = _content(data, at)
        if after > end or (place == 0 and data[at] == 0x02 and after - start != 1):
            return 0
        at = after
    return 0


def _content(data: bytes, at: int) -> tuple[int, int]:
    """Where the content of the DER element at ``at`` begins and ends."""
    more = data[at + 1] & 0x7F if data[at + 1] >= 0x80 else 0
    start = at + 2 + more
    return start, start + (int.from_bytes(data[at + 2 : start]) if more else data[at + 1])


def _openssh_size(data: bytes) -> int:
    """The same for OpenSSH's format: fields with their length in front, three of them before the number of public keys."""
    at, left, counted = 15, 3, False
    while left:
        if at + 4 > len(data):
            return at + 4
        at += 4 + int.from_bytes(data[at : at + 4])
        left -= 1
        if not left and not counted:
            if at + 4 > len(data):
                return at + 4
            left, at, counted = int.from_bytes(data[at : at + 4]) + 1, at + 4, True
    return at


def _from_base64(text: str) -> bytes | None:
    digits = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(digits + "=" * (-len(digits) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _is_token_header(part: str) -> bool:
    try:
        header = json.loads(_from_base64(part) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _holds_key(text: str) -> bool:
    candidates = [_from_base64(text)]
    if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", text):
        candidates.append(bytes.fromhex(text))
    return any(
        c and (_openssh_size(c) == len(c) if c.startswith(b"openssh-key-v1\0") else _is_private_key(c)) for c in candidates
    )


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None if the lengths do not add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length, at = int.from_bytes(data[at : at + size]), at + size
        if at + length > len(data):
            return None
        out.append((tag, data[at : at + length]))
        at += length
    return out


def _is_private_key(data: bytes) -> bool:
    """One sequence whose elements are those of a private key: RSA or DSA, EC, or PKCS#8, encrypted or not."""
    outer = _elements(data) if data[:1] == b"\x30" else None
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if set(tags) == {0x02} and len(tags) in (6, 9):  # integers only: DSA or RSA
        return max(len(content) for _, content in inner) >= 16
    if tags[:2] == [0x02, 0x04]:  # version, private value: EC
        return len(inner[1][1]) >= 16
    algorithm = inner[1:2] if tags[:1] == [0x02] else inner[:1]  # after the version, or first in an encrypted key
    parts = _elements(algorithm[0][1]) if algorithm and algorithm[0][0] == 0x30 else None
    return bool(parts) and parts[0][0] == 0x06 and 0x04 in tags[1:]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` and ``spans``.

    ``spans`` lists every secret as ``kind:start:end`` by start and then kind;
    ``base_sha256`` digests the same list of the first three kinds. Null and
    empty texts have none. Other columns are not read.
    """

    def describe(text: str | None) -> tuple:
        spans = find_secrets(text)
        base = [s for s in spans if s[0] in BASE_KINDS]
        counts = (sum(s[0] == kind for s in base) for kind in BASE_KINDS)
        return *counts, sha256_hex(join_spans(base, KINDS)), join_spans(spans, KINDS)

    results = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, text_col, lambda: lambda texts: _columns(map(describe, texts), 5), results, keep=(id_col,))


def _columns(rows, width: int) -> list:
    return list(zip(*rows, strict=True)) or [[]] * width


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; nothing else changes."""

    def redact(text: str | None) -> str | None:
        out, at = [], 0
        for start, end in merged((a, b) for _, a, b in find_secrets(text)):
            out += [text[at:start], mask]
            at = end
        return "".join((*out, text[at:])) if out else text

    return rewrite_texts(docs, text_col, lambda: lambda texts: [redact(t) for t in texts])
