"""Decoding of one DNS message (RFC 1035) into header, questions and answers.

This is the per-message helper behind :func:`tidewater.operators.dns.decode_messages`,
which runs it over Arrow batches on the executors.  It reads the header, the
question section and the answer section; later sections and trailing bytes are
ignored.  Any read past the end, a label over 63 bytes or a compression
pointer that does not point strictly before the previous one (at first, before
the name itself) makes the message malformed.
"""

from __future__ import annotations

import ipaddress

# Record type and class mnemonics; other codes print as TYPEn / CLASSn.
TYPE_NAMES = {1: "A", 2: "NS", 5: "CNAME", 12: "PTR", 15: "MX", 16: "TXT", 28: "AAAA", 65: "HTTPS"}
CLASS_NAMES = {1: "IN", 3: "CH"}

# Bytes escaped with a backslash in label and character-string text.
_ESCAPED = set(b'"().;\\@$')


class Malformed(ValueError):
    """The bytes are not a decodable DNS message."""


def _label_text(raw: bytes) -> str:
    out = []
    for b in raw:
        if b in _ESCAPED:
            out.append("\\" + chr(b))
        elif 0x21 <= b <= 0x7E:
            out.append(chr(b))
        else:
            out.append("\\%03d" % b)
    return "".join(out)


def _string_text(raw: bytes) -> str:
    out = []
    for b in raw:
        if b in (0x22, 0x5C):
            out.append("\\" + chr(b))
        elif 0x20 <= b <= 0x7E:
            out.append(chr(b))
        else:
            out.append("\\%03d" % b)
    return '"' + "".join(out) + '"'


def read_name(msg: bytes, pos: int) -> tuple[str, int]:
    """The dotted name at ``pos`` and the offset just after it in the original stream."""
    labels: list[str] = []
    end = None
    # Every pointer must land strictly before the previous landing point (at
    # first, the start of the name), so a walk always ends and loops fail.
    limit = pos
    while True:
        if pos >= len(msg):
            raise Malformed("name runs past the end")
        length = msg[pos]
        if length & 0xC0 == 0xC0:
            if pos + 1 >= len(msg):
                raise Malformed("pointer runs past the end")
            target = ((length & 0x3F) << 8) | msg[pos + 1]
            if target >= limit:
                raise Malformed("pointer does not point backwards")
            if end is None:
                end = pos + 2
            pos = limit = target
            continue
        if length > 63:
            raise Malformed("label longer than 63 bytes")
        if length == 0:
            pos += 1
            break
        if pos + 1 + length > len(msg):
            raise Malformed("label runs past the end")
        labels.append(_label_text(msg[pos + 1 : pos + 1 + length]))
        pos += 1 + length
    name = ".".join(labels) + "." if labels else "."
    return name, (end if end is not None else pos)


def _u16(msg: bytes, pos: int) -> int:
    if pos + 2 > len(msg):
        raise Malformed("read past the end")
    return (msg[pos] << 8) | msg[pos + 1]


def _u32(msg: bytes, pos: int) -> int:
    if pos + 4 > len(msg):
        raise Malformed("read past the end")
    return int.from_bytes(msg[pos : pos + 4], "big")


def _rdata_text(msg: bytes, rtype: int, start: int, length: int) -> str:
    rdata = msg[start : start + length]
    if rtype == 1 and length == 4:
        return ".".join(str(b) for b in rdata)
    if rtype == 28 and length == 16:
        return ipaddress.IPv6Address(rdata).compressed
    if rtype in (2, 5, 12):
        name, after = read_name(msg, start)
        if after > start + length:
            raise Malformed("name runs past its record")
        return name
    if rtype == 15 and length >= 3:
        pref = _u16(msg, start)
        name, after = read_name(msg, start + 2)
        if after > start + length:
            raise Malformed("name runs past its record")
        return f"{pref} {name}"
    if rtype == 16 and length >= 1:
        parts, pos = [], start
        while pos < start + length:
            n = msg[pos]
            if pos + 1 + n > start + length:
                raise Malformed("string runs past its record")
            parts.append(_string_text(msg[pos + 1 : pos + 1 + n]))
            pos += 1 + n
        return " ".join(parts)
    return f"\\# {length} {rdata.hex()}" if length else "\\# 0"


def decode(wire: bytes, transport: str | None):
    """Decode one captured message; raises :class:`Malformed` when it cannot be read.

    Returns ``(is_response, message_id, flags, questions, answers)`` where
    questions are ``(name, type, class)`` and answers ``(name, type, ttl, data)``.
    """
    msg = bytes(wire)
    if transport == "tcp":
        if len(msg) < 2 or int.from_bytes(msg[:2], "big") != len(msg) - 2:
            raise Malformed("bad TCP length prefix")
        msg = msg[2:]
    if len(msg) < 12:
        raise Malformed("short header")
    message_id, flags, qdcount, ancount = (_u16(msg, i) for i in (0, 2, 4, 6))
    pos = 12
    questions = []
    for _ in range(qdcount):
        name, pos = read_name(msg, pos)
        qtype, qclass = _u16(msg, pos), _u16(msg, pos + 2)
        pos += 4
        questions.append(
            (name, TYPE_NAMES.get(qtype, f"TYPE{qtype}"), CLASS_NAMES.get(qclass, f"CLASS{qclass}"))
        )
    is_response = bool(flags & 0x8000)
    answers = []
    for _ in range(ancount):
        name, pos = read_name(msg, pos)
        rtype, _rclass, ttl, rdlength = _u16(msg, pos), _u16(msg, pos + 2), _u32(msg, pos + 4), _u16(msg, pos + 8)
        pos += 10
        if pos + rdlength > len(msg):
            raise Malformed("record data runs past the end")
        answers.append((name, TYPE_NAMES.get(rtype, f"TYPE{rtype}"), ttl, _rdata_text(msg, rtype, pos, rdlength)))
        pos += rdlength
    if not is_response:
        answers = []
    return is_response, message_id, flags, questions, answers
