"""Decoder for object file records, each a Java-serialized array of ``(Long, float[])`` pairs.

Only this structure is supported, following the Java Object Serialization Specification, chapter 6.
Class names are checked against an allowlist and never loaded, so a malicious record cannot execute code.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

# Stream header and type codes defined by the specification.
STREAM_HEADER = b"\xac\xed\x00\x05"
NULL = 0x70
EARLIER = 0x71
CLASS = 0x72
OBJECT = 0x73
STRING = 0x74
ARRAY = 0x75
END_OF_BLOCK = 0x78
FIRST_HANDLE = 0x7E0000
SERIALIZABLE = 0x02

# Allowed classes, mapped to their fields (type code followed by name) and their superclass.
KNOWN_CLASSES = {
    b"[Lscala.Tuple2;": ([], None),
    b"[Ljava.lang.Object;": ([], None),
    b"scala.Tuple2": ([b"L_1", b"L_2"], None),
    b"java.lang.Long": ([b"Jvalue"], b"java.lang.Number"),
    b"java.lang.Number": ([], None),
    b"[F": ([], None),
}


class CorruptRecordError(ValueError):
    """Raised when a record cannot be decoded into series. The message is the reason code."""


class _HandleEntry(NamedTuple):
    """A handle table entry, used to resolve back-references later in the stream."""

    kind: bytes
    value: object


def decode_record(payload: bytes) -> list[tuple[int, bytes]]:
    """Decode a record into ``(series_id, points)`` pairs, with points as packed big-endian 32-bit floats."""
    if not payload:
        raise CorruptRecordError("empty_record")
    return _ObjectStreamReader(payload).record()


def _require(condition: bool) -> None:
    if not condition:
        raise CorruptRecordError("unexpected_content")


class _ObjectStreamReader:
    def __init__(self, payload: bytes) -> None:
        self.payload = payload
        self.position = 0
        self.items: list[_HandleEntry | None] = []

    def record(self) -> list[tuple[int, bytes]]:
        _require(self.take(4) == STREAM_HEADER and self.code() == ARRAY)
        self.class_name(b"[Lscala.Tuple2;", b"[Ljava.lang.Object;")
        self.reserve()
        pairs = [
            self.instance(OBJECT, b"scala.Tuple2", self.pair)
            for _ in range(self.length())
        ]
        _require(self.position == len(self.payload))
        return pairs

    def pair(self) -> tuple[int, bytes]:
        series_id = self.instance(OBJECT, b"java.lang.Long", lambda: self.number(">q"))
        return series_id, self.instance(
            ARRAY, b"[F", lambda: self.take(4 * self.length())
        )

    def instance(self, expected_code: int, class_name: bytes, read_content):
        code = self.code()
        if code == EARLIER:
            return self.earlier(class_name)
        _require(code == expected_code)
        self.class_name(class_name)
        handle = self.reserve()
        self.items[handle] = _HandleEntry(class_name, read_content())
        return self.items[handle].value

    def class_name(self, *allowed: bytes | None) -> None:
        """Read and validate the descriptor of one of the ``allowed`` classes, ignoring its serialVersionUID."""
        code = self.code()
        if code != CLASS:
            _require(
                code in (NULL, EARLIER)
                and (None if code == NULL else self.earlier(b"class")) in allowed
            )
            return
        name = self.text()
        _require(name in allowed)
        self.take(8)
        self.items.append(_HandleEntry(b"class", name))
        fields, superclass = KNOWN_CLASSES[name]
        _require(self.code() == SERIALIZABLE and self.number(">H") == len(fields))
        _require(
            [self.field() for _ in fields] == fields and self.code() == END_OF_BLOCK
        )
        self.class_name(superclass)

    def field(self) -> bytes:
        field_type, name = self.take(1), self.text()
        if field_type == b"L":
            if (code := self.code()) == EARLIER:
                self.earlier(b"string")
            else:
                _require(code == STRING)
                self.items.append(_HandleEntry(b"string", self.text()))
        return field_type + name

    def reserve(self) -> int:
        self.items.append(None)
        return len(self.items) - 1

    def earlier(self, expected_kind: bytes):
        handle = self.number(">i") - FIRST_HANDLE
        entry = self.items[handle] if 0 <= handle < len(self.items) else None
        _require(entry is not None and entry.kind == expected_kind)
        return entry.value

    def take(self, num_bytes: int) -> bytes:
        start, self.position = self.position, self.position + num_bytes
        if self.position > len(self.payload):
            raise CorruptRecordError("cut_short")
        return self.payload[start : self.position]

    def code(self) -> int:
        return self.take(1)[0]

    def number(self, fmt: str) -> int:
        return struct.unpack(fmt, self.take(struct.calcsize(fmt)))[0]

    def length(self) -> int:
        count = self.number(">i")
        _require(count >= 0)
        return count

    def text(self) -> bytes:
        return self.take(self.number(">H"))
