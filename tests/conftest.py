import decimal
import datetime as dt
import glob
import os
import tempfile

import duckdb
import pytest

from lakeloom.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeloom-tests-")
    session = build_session(
        master="local[4]",
        extra={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(sf: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir(sf), "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    if value is None:
        return "<null>"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, decimal.Decimal):
        return f"{float(value):.9g}"
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(canon(v) for v in value) + "]"
    return str(value)


def rows_of(values):
    return sorted(tuple(canon(v) for v in row) for row in values)


def assert_same_rows(df, con, sql):
    got = rows_of([tuple(r) for r in df.collect()])
    exp = rows_of(con.execute(sql).fetchall())
    if got != exp:
        got_set, exp_set = set(got), set(exp)
        missing = [r for r in exp if r not in got_set][:3]
        extra = [r for r in got if r not in exp_set][:3]
        raise AssertionError({"rows": (len(got), len(exp)), "missing": missing, "extra": extra})
