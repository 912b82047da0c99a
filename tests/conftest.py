import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[*]").appName("shelfcast-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-tests-"))
    yield s


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.date() if v.hour == v.minute == v.second == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def same_rows(a, b, rel=1e-9, abs_tol=1e-9):
    """Compare two row lists as multisets, numbers within a tolerance."""
    ra = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    rb = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    assert len(ra) == len(rb), f"{len(ra)} rows vs {len(rb)}"
    for x, y in zip(ra, rb):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol), f"{x} != {y}"
            else:
                assert u == v, f"{x} != {y}"


__all__ = ["data_dir", "same_rows", "date"]
