import math
from collections import Counter
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def multiset(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)
