"""Compare a Spark result with a DuckDB result as multisets of rows."""

import duckdb
import numpy as np
import pandas as pd

TABLES = ("log_lines", "hit_history", "hit_cells", "traffic_rows", "topic_records")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if pd.api.types.is_scalar(v) and pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", v.value // 1000)
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return ("date", v.isoformat())
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    return v


def rows_of(df: pd.DataFrame, columns: list) -> list:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same(spark_df, duck_df: pd.DataFrame, label: str = "") -> None:
    got = spark_pdf(spark_df)
    cols = list(got.columns)
    assert set(cols) == set(duck_df.columns), f"{label}: columns {cols} vs {list(duck_df.columns)}"
    duck_df = duck_df.copy()
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date":
            duck_df[field.name] = pd.to_datetime(duck_df[field.name]).dt.date
    a, b = rows_of(got, cols), rows_of(duck_df, cols)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{label}: {len(a)} vs {len(b)} rows; spark only {only_a}; sql only {only_b}")
