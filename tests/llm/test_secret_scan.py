"""All passwords, tokens and keys here are made up for the tests."""

import base64
import json
import random
import re
import time

from texts import documents, odd_documents

from carewise.llm.secret_scan import find_secrets, redact_secrets, scan_secrets


def found(text):
    return [(kind, text[a:b]) for kind, a, b in find_secrets(text)]


def der(tag, content):
    size = len(content)
    return bytes([tag, size] if size < 128 else [tag, 0x82, *size.to_bytes(2)]) + content


def test_forms():
    assert found('my Password = "hunter22x" ok') == [("assign", 'Password = "hunter22x')]
    assert found("token: abc") == []
    assert found("API_KEY:abcdef apikey=123456") == [("assign", "API_KEY:abcdef"), ("assign", "apikey=123456")]
    assert found("paſſword=abcdefgh toKen=abcdefgh") == []
    assert found("AKIA" + "B" * 16 + " AKIAB") == [("access", "AKIA" + "B" * 16)]
    assert found("x" + "0a" * 12 + "g " + "0a" * 11) == [("hex", "0a" * 12)]
    # The match "secret:token" is too short; its second half is not tried again.
    assert found("secret:token:abcdef") == []


def test_signed_tokens_need_a_header():
    part = lambda d: base64.urlsafe_b64encode(json.dumps(d).encode()).decode().rstrip("=")
    good = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    assert found(f"Bearer {good} end") == [("jwt", good)]
    assert found(f"Bearer {part({'typ': 'JWT'})}.{part({'sub': 'x'})}.c2ln end") == []


def test_keys_need_lengths_that_add_up():
    key = der(0x30, der(0x02, b"\0") + b"".join(der(0x02, bytes(range(1, 65))) for _ in range(8)))
    body = base64.encodebytes(key).decode().strip()
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    assert found(pem) == [("key", body)]
    assert ("key", key.hex().upper()) in found(f"{key.hex().upper()}.")
    assert found(base64.b64encode(key[:-1]).decode()) == []
    assert found(base64.b64encode(b"nothing but ordinary words in here, no key at all").decode()) == []
    algorithm = der(0x30, der(0x06, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01") + b"\x05\0")
    wrapped = base64.b64encode(der(0x30, der(0x02, b"\0") + algorithm + der(0x04, key))).decode()
    assert found(f"see {wrapped}\nthen\nmore") == [("key", wrapped)]


def test_keys_are_found_however_their_lines_are_divided():
    key = der(0x30, der(0x02, b"\0") + b"".join(der(0x02, bytes(range(1, 65))) for _ in range(8)))
    field = lambda b: len(b).to_bytes(4) + b
    public = field(b"ssh-ed25519") + field(bytes(range(32)))
    ssh = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(public) + field(bytes(range(200)))
    for data, name in ((key, "RSA"), (ssh, "OPENSSH")):
        digits = base64.b64encode(data).decode()
        for width in (20, 64):
            lines = [digits[i : i + width] for i in range(0, len(digits), width)]
            for between in ("\n", "\r\n", "\n    ", "  \n", "\\n", "\\r\\n", '\\n"\n    "', "\n# ", '" +\n  "'):
                body = between.join(lines)
                text = f"a: |{between}-----BEGIN {name} PRIVATE KEY-----{between}{body}{between}-----END {name} PRIVATE KEY-----"
                assert [f for f in found(text) if f[0] == "key"] == [("key", body)], (name, width, between)
    assert found("MANY PEOPLE MIGHT COME, MISSING MICE AND MILK " * 50) == []


def test_public_keys_are_no_secrets():
    field = lambda b: len(b).to_bytes(4) + b
    number = bytes(range(1, 129))
    ssh = base64.b64encode(field(b"ssh-rsa") + field(b"\1\0\1") + field(number)).decode()
    algorithm = der(0x30, der(0x06, b"\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01") + b"\x05\0")
    numbers = der(0x30, der(0x02, number) + der(0x02, b"\1\0\1"))
    wrapped = der(0x30, algorithm + der(0x03, b"\0" + numbers))
    for text in (f"ssh-rsa {ssh} me@host", *(base64.encodebytes(k).decode() for k in (numbers, wrapped))):
        assert [f for f in found(text) if f[0] == "key"] == []


def test_long_texts_that_look_like_keys_take_little_time():
    """A megabyte each; reading on from every possible beginning would take hours."""
    names = "MILLER,MILLS,MCCOY,MAIER,MIILER,MEYER,MOORE,"
    for unit in (names, "MIL/ ", "MIIEpAIBAAKC", "b3BlbnNzaC1rZXktdjEA", "MIIEpAIBAAKCAQEA\n"):
        text = unit * (1_000_000 // len(unit))
        begun = time.process_time()
        assert [f for f in find_secrets(text) if f[0] == "key"] == []
        assert time.process_time() - begun < 10


def test_plain_kinds_match_their_patterns():
    rng = random.Random(6)
    parts = ["password", "Token", "api_key", "secret", "=", ": ", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n", "x", "-"]
    plain = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        expected = [
            (kind, *m.span())
            for kind, (pattern, group, least) in plain.items()
            for m in re.finditer(pattern, text, re.ASCII)
            if len(m[group]) >= least
        ]
        assert [s for s in find_secrets(text) if s[0] in plain] == expected


def test_redaction_and_odd_rows(spark):
    texts = ['set token = "abcdef0123456789abcdef01" now', "clean", None, ""]
    left = {r.doc_id: r.text for r in redact_secrets(documents(spark, texts)).collect()}
    assert left == {0: 'set [secret]" now', 1: "clean", 2: None, 3: ""}
    first = scan_secrets(documents(spark, texts)).filter("doc_id = 0").first()
    assert (first.n_assign, first.n_access, first.n_hex, first.spans) == (1, 0, 1, "assign:4:37,hex:13:37")
    odd = odd_documents(spark).selectExpr("*", "1 AS spans", "2 AS n_hex")
    assert {r.spans for r in scan_secrets(odd).collect()} == {""}
    assert sorted(map(str, redact_secrets(odd).collect())) == sorted(map(str, odd.collect()))
    assert scan_secrets(odd.limit(0)).collect() == redact_secrets(odd.limit(0)).collect() == []
