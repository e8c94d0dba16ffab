"""Comparing Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import duckdb
import pandas as pd

TABLES = ["subscribers", "contacts", "app_usage", "sender_categories", "category_topics", "app_sets",
          "column_notes"]


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        kind = str(df[c].dtype)
        if kind.startswith("datetime"):
            df[c] = pd.to_datetime(df[c], utc=True).astype("datetime64[ns, UTC]").astype("int64")
        elif df[c].dtype == object:
            df[c] = df[c].astype(str)
        else:
            df[c] = df[c].astype(float).round(6)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    assert len(got) == len(duck_df)
    pd.testing.assert_frame_equal(normalise(got), normalise(duck_df), check_dtype=False, rtol=1e-6, atol=1e-6)


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
