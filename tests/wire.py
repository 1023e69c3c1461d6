"""Simple, slow reference GTFS-Realtime protobuf codec used to test the optimized decoder."""

import struct

STOP_EVENTS = ("arrival", "departure")

_TRIP = {1: ("trip_id", str), 5: ("route_id", str)}
_DELAY = {1: ("delay", int)}
_UPDATE = {2: ("arrival", _DELAY), 3: ("departure", _DELAY), 4: ("stop_id", str)}
_POSITION = {
    1: ("latitude", float),
    2: ("longitude", float),
    3: ("bearing", float),
    5: ("speed", float),
}
_ENTITY = {
    3: ("trip_update", {1: ("trip", _TRIP), 2: ("stop_time_update", [_UPDATE])}),
    4: ("vehicle", {1: ("trip", _TRIP), 2: ("position", _POSITION)}),
}
_FEED = {2: ("entity", [_ENTITY])}


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, wire_type: int, payload: bytes = b"") -> bytes:
    return (
        encode_varint(field_number << 3 | wire_type)
        + (encode_varint(len(payload)) if wire_type == 2 else b"")
        + payload
    )


_UNKNOWN_FIELDS = (
    field(9, 0, encode_varint(2**40))
    + field(1000, 2, b"\xff\xfe")
    + field(11, 1, bytes(8))
)


def _encode(message: dict, schema: dict) -> bytes:
    encoded = b""
    for field_number, (name, field_type) in schema.items():
        value = message.get(name)
        if value is None:
            continue
        if field_type is int:
            encoded += field(field_number, 0, encode_varint(value))
        elif field_type is float:
            encoded += field(field_number, 5, struct.pack("<f", value))
        elif field_type is str:
            encoded += field(field_number, 2, value.encode())
        elif isinstance(field_type, list):
            encoded += b"".join(
                field(field_number, 2, _encode(item, field_type[0])) for item in value
            )
        else:
            encoded += field(field_number, 2, _encode(value, field_type))
    return encoded + _UNKNOWN_FIELDS


def encode_feed(entities: list[dict]) -> bytes:
    """Encode entities as a feed message, adding unknown fields at every nesting level."""
    return _encode({"entity": entities}, _FEED)


def _read_bytes(buffer: bytearray, size: int) -> bytes:
    if size > len(buffer):
        raise ValueError("cut off")
    chunk = bytes(buffer[:size])
    del buffer[:size]
    return chunk


def _read_varint(buffer: bytearray) -> int:
    value = 0
    for shift in range(0, 70, 7):
        (byte,) = _read_bytes(buffer, 1)
        value |= (byte & 127) << shift
        if byte < 128:
            return value % 2**64
    raise ValueError("endless varint")


def _iter_fields(buffer: bytearray, group_number: int | None = None):
    while buffer or group_number:
        field_number, wire_type = divmod(_read_varint(buffer), 8)
        if (field_number, wire_type) == (group_number, 4):
            return
        if not 0 < field_number < 2**29 or wire_type not in (0, 1, 2, 3, 5):
            raise ValueError("bad tag")
        if wire_type == 3:
            list(_iter_fields(buffer, field_number))
        elif wire_type == 0:
            yield field_number, wire_type, _read_varint(buffer)
        else:
            yield field_number, wire_type, _read_bytes(
                buffer, {1: 8, 5: 4}.get(wire_type) or _read_varint(buffer)
            )


def _decode(payload: bytes, schema: dict, message: dict | None = None) -> dict:
    defaults = {
        name: [] if isinstance(field_type, list) else None
        for name, field_type in schema.values()
    }
    message = message or defaults
    for field_number, wire_type, value in _iter_fields(bytearray(payload)):
        name, field_type = schema.get(field_number, (None, None))
        if field_type is int and wire_type == 0:
            message[name] = (value + 2**31) % 2**32 - 2**31
        elif field_type is float and wire_type == 5:
            (message[name],) = struct.unpack("<f", value)
        elif field_type is str and wire_type == 2:
            message[name] = value.decode()
        elif isinstance(field_type, list) and wire_type == 2:
            message[name].append(_decode(value, field_type[0]))
        elif isinstance(field_type, dict) and wire_type == 2:
            message[name] = _decode(value, field_type, message[name])
    return message


def decode_feed(payload: bytes | None) -> list[dict] | None:
    """Decode a feed message into entities, or return None if it is missing or malformed."""
    try:
        return None if payload is None else _decode(payload, _FEED)["entity"]
    except ValueError:
        return None
