"""A plain-Python statement of the message rules, one message at a time.

Used only by the tests, as an independent brute-force version of the Spark judging to
compare with row by row.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import re
import struct

ROOT = "fleet"
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
UTC_FORM = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(?:Z|\+00:00)")
BASIC_FORM = re.compile(r"(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(?:[.,](\d+))?")
EXTENDED_FORM = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(?:([+-])(\d{2}):(\d{2}))?)?"
)
TRUE_WORDS = {"true", "t", "yes", "y", "on", "1"}
FALSE_WORDS = {"false", "f", "no", "n", "off", "0"}
MISSING = object()
UTC = dt.timezone.utc


def _reject_constant(name):
    raise ValueError(name)


def decode(payload: bytes):
    try:
        text = payload.decode("utf-8")
        value = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _to_float32(x: float) -> float:
    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.inf


def measure(value):
    if isinstance(value, bool):
        number = 1.0 if value else 0.0
    elif isinstance(value, (int, float)):
        number = float(value)
    elif isinstance(value, str) and DECIMAL.fullmatch(value.strip(" \t\n\r\x0b\x0c")):
        number = float(value.strip(" \t\n\r\x0b\x0c"))
    else:
        return "bad_measure", None
    narrow = _to_float32(number)
    if math.isinf(narrow) or math.isnan(narrow) or (narrow == 0 and number != 0):
        return "bad_value", None
    return "ok", narrow


def int32(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, int):
        whole = value
    elif isinstance(value, float):
        whole = int(math.floor(abs(value) + 0.5)) * (1 if value >= 0 else -1)
    elif isinstance(value, str) and INTEGER.fullmatch(value.strip(" \t\n\r\x0b\x0c")):
        whole = int(value.strip(" \t\n\r\x0b\x0c"))
    else:
        return None
    return whole if -(2**31) <= whole <= 2**31 - 1 else None


def boolean(value):
    if isinstance(value, bool):
        return value
    if isinstance(value, str):
        word = value.strip(" \t\n\r\x0b\x0c").lower()
        if word in TRUE_WORDS:
            return True
        if word in FALSE_WORDS:
            return False
    return MISSING


def _instant(m, with_offset: bool, discard_negative: bool):
    g = m.groups()
    year, month, day = int(g[0]), int(g[1]), int(g[2])
    hour = int(g[3]) if g[3] else 0
    minute = int(g[4]) if g[4] else 0
    second = int(g[5]) if g[5] else 0
    micros = int((g[6] or "")[:6].ljust(6, "0"))
    if hour > 23 or minute > 59 or second > 59:
        return None
    if month < 1 or month > 12 or day < 1 or day > calendar.monthrange(year, month)[1]:
        return None
    t = dt.datetime(year, month, day, hour, minute, second, micros, tzinfo=UTC)
    if with_offset and g[7]:
        oh, om = int(g[8]), int(g[9])
        if oh > 23 or om > 59:
            return None
        sign = -1 if g[7] == "-" else 1
        if not (discard_negative and sign < 0):
            t -= sign * dt.timedelta(hours=oh, minutes=om)
    return t


def normalize(value, received_at, discard_negative=False):
    """(time, fell_back, bad) of a timestamp field value."""
    if not isinstance(value, str):
        return received_at, True, False
    if value.endswith("Z") or value.endswith("+00:00"):
        m = UTC_FORM.fullmatch(value)
        t = _instant(m, False, False) if m else None
        return t, False, t is None
    if "T" in value and not any(c in value for c in "+-Z"):
        m = BASIC_FORM.fullmatch(value)
        t = _instant(m, False, False) if m else None
        return t, False, t is None
    m = EXTENDED_FORM.fullmatch(value)
    t = _instant(m, True, discard_negative) if m else None
    if t is None:
        return received_at, True, False
    return t, False, False


def judge(topic: str, payload: bytes, received_at: dt.datetime, registered: set[str]) -> dict:
    """The outcome of one message: reason (None when accepted) and the stored values."""
    out = {"reason": None}
    parts = topic.split("/")
    if len(parts) != 4 or parts[0] != ROOT or parts[1] != "sensor":
        return {"reason": "bad_topic"}
    device, kind = parts[2], parts[3]
    if kind not in ("data", "heartbeat"):
        return {"reason": "unsupported_type"}
    obj = decode(payload)
    if obj is None:
        return {"reason": "bad_json"}
    device_id = obj.get("device_id", MISSING)
    if not isinstance(device_id, str) or device_id != device:
        return {"reason": "id_mismatch"}
    if device == "":
        return {"reason": "missing_field"}
    if kind == "data":
        temperature, humidity = obj.get("temperature"), obj.get("humidity")
        ts = obj.get("timestamp")
        if temperature is None or humidity is None or not ts:
            return {"reason": "missing_field"}
        (t_out, t_val), (h_out, h_val) = measure(temperature), measure(humidity)
        if "bad_measure" in (t_out, h_out):
            return {"reason": "bad_measure"}
        if device not in registered:
            return {"reason": "unknown_device"}
        if ts == "1970-01-01 01:00:02":
            time, bad = received_at, False
        else:
            time, _, bad = normalize(ts, received_at)
        if bad:
            return {"reason": "bad_timestamp"}
        if "bad_value" in (t_out, h_out):
            return {"reason": "bad_value"}
        out.update(time=time, temperature=t_val, humidity=h_val)
        return out
    if device not in registered:
        return {"reason": "unknown_device"}
    ts = obj.get("timestamp", MISSING)
    if ts is MISSING:
        time, bad = received_at, False
    else:
        time, _, bad = normalize(ts, received_at)
    if bad:
        return {"reason": "bad_timestamp"}
    values = {}
    for name, default in (("rssi", -999), ("free_heap", 0), ("uptime", 0), ("min_heap", 0)):
        raw = obj.get(name)
        if raw is None:
            values[name] = default
        else:
            values[name] = int32(raw)
            if values[name] is None:
                return {"reason": "bad_value"}
    raw = obj.get("ntp_sync", MISSING)
    if raw is MISSING:
        values["ntp_sync"] = False
    elif raw is None:
        values["ntp_sync"] = None
    else:
        values["ntp_sync"] = boolean(raw)
        if values["ntp_sync"] is MISSING:
            return {"reason": "bad_value"}
    out.update(time=time, **values)
    return out
