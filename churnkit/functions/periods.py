"""Period families: tiny time series laid across a subscriber row.

Columns named ``<measure>_<stat>_<period>`` whose name contains ``_mnt`` or
``_wk`` form a family named by the column name less its last ``_`` part
(``all_cnt_mea_mnt3`` is in family ``all_cnt_mea``).  Members are taken in
physical column order unless an explicit period order is given.  Every
feature is a projection over one row: no shuffle, whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.functions.expressions import round_half_even

PERIOD_MARKERS = ("_mnt", "_wk")


def is_period_column(name: str) -> bool:
    return any(marker in name for marker in PERIOD_MARKERS)


def period_families(columns: list[str]) -> dict[str, list[str]]:
    """Family name -> member columns, in the order the columns are given."""
    families: dict[str, list[str]] = {}
    for name in columns:
        if is_period_column(name) and "_" in name:
            families.setdefault(name.rsplit("_", 1)[0], []).append(name)
    return families


def forward_filled(members: list[str]) -> list[Column]:
    """Each member takes the nearest earlier non-null member; a leading null stays."""
    return [F.coalesce(*[F.col(m) for m in reversed(members[: i + 1])]) for i in range(len(members))]


def diff_expr(filled: list[Column]) -> Column:
    """Percent change of the first value from the last, 2 decimals.

    0 when the last value is 0 (even if the first is missing); otherwise null
    when either end is missing.
    """
    first, last = filled[0], filled[-1]
    pct = F.try_divide(first - last, last) * F.lit(100.0)
    return F.when(last == 0, F.lit(0.0)).otherwise(round_half_even(pct, 2))


def total_expr(filled: list[Column]) -> Column:
    """Sum of the filled values; null when the first value is missing."""
    total = filled[0]
    for col in filled[1:]:
        total = total + col
    return F.when(filled[0].isNotNull(), total)


def slope_weights(n: int) -> list[float]:
    """Least-squares slope against 1..n as a weighted sum: 6(2i - n - 1) / (n(n^2 - 1))."""
    if n < 2:
        return [0.0] * n
    denom = n * (n * n - 1)
    return [6.0 * (2 * i - n - 1) / denom for i in range(1, n + 1)]


def slope_expr(filled: list[Column], digits: int | None = 3) -> Column:
    """Least-squares slope of the filled values; null when the first is missing."""
    n = len(filled)
    if n < 2:
        raw = F.lit(0.0)
    elif n == 2:
        raw = filled[1] - filled[0]
    elif n == 3:
        raw = (filled[2] - filled[0]) / F.lit(2.0)
    else:
        denom = float(n * (n * n - 1))
        raw = None
        for i, col in enumerate(filled, start=1):
            term = col * F.lit(float(6 * (2 * i - n - 1)))
            raw = term if raw is None else raw + term
        raw = raw / F.lit(denom)
    value = raw if digits is None else round_half_even(raw, digits)
    return F.when(filled[0].isNotNull(), value)


def _families(df: DataFrame, families: list[str] | None) -> dict[str, list[str]]:
    found = period_families(df.columns)
    if families is None:
        return found
    missing = [f for f in families if f not in found]
    if missing:
        raise ValueError(f"no period columns for families {missing}")
    return {f: found[f] for f in families}


def period_ffill(df: DataFrame, families: list[str] | None = None, key: str = "abon_id") -> DataFrame:
    """The key and the forward-filled members of each family."""
    cols = [F.col(key)]
    for members in _families(df, families).values():
        cols += [c.alias(m) for c, m in zip(forward_filled(members), members)]
    return df.select(*cols)


def period_features(df: DataFrame, families: list[str] | None = None, key: str = "abon_id",
                    stats: tuple[str, ...] = ("diff", "total")) -> DataFrame:
    """One row per input row: the key then ``<family>_<stat>`` for every family."""
    builders = {"diff": diff_expr, "total": total_expr, "slope": slope_expr}
    cols = [F.col(key)]
    for family, members in _families(df, families).items():
        filled = forward_filled(members)
        cols += [builders[stat](filled).alias(f"{family}_{stat}") for stat in stats]
    return df.select(*cols)


def period_slope_fixed(df: DataFrame, stems: list[str],
                       periods: tuple[str, ...] = ("mnt3", "mnt1", "wk1")) -> DataFrame:
    """Append an unrounded ``<stem>_slope`` over an explicit period order."""
    extra = []
    for stem in stems:
        filled = forward_filled([f"{stem}_{p}" for p in periods])
        extra.append(slope_expr(filled, digits=None).alias(f"{stem}_slope"))
    return df.select("*", *extra)


# Period layout of the standard subscriber extract: (family, periods) in
# physical column order.  Used to state the period features in DuckDB SQL.
SUBSCRIBER_PERIOD_LAYOUT = [
    ("all_cnt_min", ("mnt3", "mnt1", "wk1")), ("all_cnt_max", ("mnt3", "mnt1", "wk1")),
    ("all_cnt_mea", ("mnt3", "mnt1", "wk1")), ("all_cnt_std", ("mnt3", "mnt1", "wk1")),
    ("num_act_days_min", ("mnt3", "mnt1")), ("num_act_days_mea", ("mnt3", "mnt1")),
    ("num_act_days_std", ("mnt3", "mnt1")),
    ("sms_in_cnt_mea", ("mnt3", "mnt1", "wk1")), ("sms_in_cnt_std", ("mnt3", "mnt1", "wk1")),
    ("voice_in_tar_dur_min", ("mnt3", "mnt1", "wk1")), ("voice_in_tar_dur_mea", ("mnt3", "mnt1", "wk1")),
    ("voice_out_tar_dur_min", ("mnt3", "mnt1", "wk1")), ("voice_out_tar_dur_mea", ("mnt3", "mnt1", "wk1")),
    ("voice_in_td_cnt_min", ("mnt3", "mnt1")), ("voice_in_td_cnt_max", ("mnt3", "mnt1")),
    ("voice_in_td_cnt_mea", ("mnt3", "mnt1")), ("voice_in_td_cnt_td", ("mnt3", "mnt1")),
    ("voice_out_td_cnt_min", ("mnt3", "mnt1", "wk1")), ("voice_out_td_cnt_mea", ("mnt3", "mnt1", "wk1")),
    ("voice_out_td_cnt_td", ("mnt3", "mnt1", "wk1")),
    ("content_cnt_mea", ("mnt3", "mnt1")), ("data_3g_tv_cnt_std", ("mnt3", "mnt1")),
    ("conn_out_uniq_cnt_min", ("mnt3", "mnt1", "wk1")), ("conn_out_uniq_cnt_mea", ("mnt3", "mnt1", "wk1")),
    ("internet_vol_max", ("mnt3", "mnt1", "wk1")), ("internet_vol_mea", ("mnt3", "mnt1", "wk1")),
    ("voice_rival_in_part_mea", ("mnt3", "mnt1")), ("voice_rival_in_part_max", ("mnt3", "mnt1")),
]


def _sql_filled(members: list[str]) -> list[str]:
    return [f"coalesce({', '.join(reversed(members[: i + 1]))})" for i in range(len(members))]


def _sql_stat(stat: str, filled: list[str]) -> str:
    first, last = filled[0], filled[-1]
    if stat == "diff":
        return (f"CASE WHEN {last} = 0 THEN 0.0 WHEN {first} IS NULL OR {last} IS NULL THEN NULL "
                f"ELSE round_even(({first} - {last}) / {last} * 100 * 100, 0) / 100 + 0.0 END")
    if stat == "total":
        return f"CASE WHEN {first} IS NOT NULL THEN {' + '.join(filled)} END"
    n = len(filled)
    if n == 1:
        raw = "0.0"
    elif n == 2:
        raw = f"({filled[1]} - {filled[0]})"
    else:
        raw = f"(({filled[2]} - {filled[0]}) / 2.0)"
    value = raw if stat == "slope_raw" else f"(round_even({raw} * 1000, 0) / 1000 + 0.0)"
    return f"CASE WHEN {first} IS NOT NULL THEN {value} END"


def period_sql(families: list[str] | None, stats: tuple[str, ...], ffill: bool = False,
               layout: list | None = None) -> str:
    """DuckDB statement of period features for the given families and stats."""
    layout = dict(layout or SUBSCRIBER_PERIOD_LAYOUT)
    names = families if families is not None else list(layout)
    cols = ["abon_id"]
    for family in names:
        members = [f"{family}_{p}" for p in layout[family]]
        filled = _sql_filled(members)
        if ffill:
            cols += [f"{expr} AS {m}" for expr, m in zip(filled, members)]
        cols += [f"{_sql_stat(stat, filled)} AS {family}_{stat}" for stat in stats]
    return f"SELECT {', '.join(cols)} FROM subscribers"


PERIOD_FFILL_SQL = period_sql(["all_cnt_mea", "num_act_days_mea"], (), ffill=True)
PERIOD_DIFF_SQL = period_sql(["all_cnt_mea", "num_act_days_mea", "voice_in_td_cnt_td"], ("diff",))
PERIOD_TOTAL_SQL = period_sql(["all_cnt_mea", "num_act_days_mea", "internet_vol_max"], ("total",))
PERIOD_SLOPE_SQL = period_sql(None, ("slope",))
PERIOD_FEATURES_SQL = period_sql(None, ("diff", "total"))
PERIOD_SLOPE_FIXED_SQL = (
    "SELECT abon_id, lt, "
    + ", ".join(f"{_sql_stat('slope_raw', _sql_filled([f'{s}_mnt3', f'{s}_mnt1', f'{s}_wk1']))} AS {s}_slope"
                for s in ["all_cnt_mea", "voice_out_td_cnt_mea", "internet_vol_mea"])
    + " FROM subscribers")
