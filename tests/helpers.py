import math


def norm(v, places=6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=repr)


def same_rows(a, b, places=6):
    return sorted((tuple(norm(x, places) for x in r) for r in a), key=repr) == sorted(
        (tuple(norm(x, places) for x in r) for r in b), key=repr
    )
