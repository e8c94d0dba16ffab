"""Lookups: contact taxonomy, application sets and labels joined onto facts.

Dimensions are broadcast only after their size is checked
(:func:`bounded_broadcast`); a dimension over the bound is joined with a
shuffle instead, where adaptive execution splits partitions made hot by a
heavy key (the balance-service number is in about a tenth of contact rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.sources.tables import ID, LABEL

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

OTHER_CATEGORY = "other"
UNKNOWN_TOPIC = "other"
SUSPICIOUS_LABEL = "SUSPICIOUS_APP"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def sender_dimension(sender_categories: DataFrame) -> DataFrame:
    """One row per key: the category with the highest order wins.

    A key listed twice in one category, or in several categories, would
    otherwise multiply contact rows in the join.
    """
    return (sender_categories
            .groupBy("bnum")
            .agg(F.max_by("category", "category_order").alias("category")))


def assign_category(contacts: DataFrame, sender_categories: DataFrame) -> DataFrame:
    """Add ``category`` by exact, case-sensitive key match; unknown keys are 'other'."""
    dim = bounded_broadcast(sender_dimension(sender_categories).withColumnRenamed("category", "_category"))
    joined = contacts.join(dim, "bnum", "left")
    return joined.select(*contacts.columns,
                         F.coalesce(F.col("_category"), F.lit(OTHER_CATEGORY)).alias("category"))


def assign_topic(categorised: DataFrame, category_topics: DataFrame) -> DataFrame:
    """Add ``topic``, ``carrier_flag`` and ``casual_flag`` from the category.

    A category missing from the topic table gets topic 'other' and both
    flags false.
    """
    dim = bounded_broadcast(category_topics.select(
        "category", F.col("topic").alias("_topic"),
        F.col("carrier_flag").alias("_carrier"), F.col("casual_flag").alias("_casual")))
    joined = categorised.join(dim, "category", "left")
    return joined.select(
        *categorised.columns,
        F.coalesce(F.col("_topic"), F.lit(UNKNOWN_TOPIC)).alias("topic"),
        F.coalesce(F.col("_carrier"), F.lit(False)).alias("carrier_flag"),
        F.coalesce(F.col("_casual"), F.lit(False)).alias("casual_flag"))


def categorise_contacts(contacts: DataFrame, sender_categories: DataFrame,
                        category_topics: DataFrame) -> DataFrame:
    """Category, topic and flags for every contact row (two broadcast joins, one stage)."""
    return assign_topic(assign_category(contacts, sender_categories), category_topics)


def item_set_dimension(app_sets: DataFrame, names: list[str]) -> DataFrame:
    """One row per application with a boolean membership column per set name."""
    return (app_sets.filter(F.col("set_name").isin(names))
            .groupBy(F.col("application").alias("Application"))
            .agg(*[F.max(F.col("set_name") == name).alias(f"_in_{name}") for name in names]))


def flag_sets(facts: DataFrame, app_sets: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Add one boolean column per entry of ``flags`` (output column -> set name).

    Membership uses the distinct application ids of each set; a null
    application is in no set, so every flag is true or false, never null.
    """
    names = sorted(set(flags.values()))
    dim = bounded_broadcast(item_set_dimension(app_sets, names))
    joined = facts.join(dim, "Application", "left")
    return joined.select(*facts.columns, *[
        F.coalesce(F.col(f"_in_{set_name}"), F.lit(False)).alias(out)
        for out, set_name in flags.items()])


def flag_item_sets(app_usage: DataFrame, app_sets: DataFrame) -> DataFrame:
    """Mark each app row as suspicious and as high-churn by set membership."""
    return flag_sets(app_usage, app_sets, {"is_susp_app": "suspicious", "is_high_churn": "high_churn"})


def collapse_item_set(app_usage: DataFrame, app_sets: DataFrame,
                      set_name: str = "suspicious", label: str = SUSPICIOUS_LABEL) -> DataFrame:
    """Relabel members of a set as one item; other ids become decimal strings."""
    flagged = flag_sets(app_usage, app_sets, {"_member": set_name})
    return flagged.select(
        *app_usage.columns,
        F.when(F.col("_member"), F.lit(label))
         .otherwise(F.col("Application").cast("string")).alias("app_label"))


def attach_label(facts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Copy each subscriber's label onto their fact rows; orphans get null.

    The subscriber side is one row per id (two narrow columns), so the join
    keeps the fact row count.  It is a shuffle join on the id, which scales
    with the subscriber table rather than being broadcast.
    """
    labels = subscribers.select(ID, LABEL)
    return facts.join(labels, ID, "left").select(*facts.columns, LABEL)


def filter_cohort(app_usage: DataFrame, subscribers: DataFrame, app_sets: DataFrame,
                  target: int = 1, set_name: str = "top") -> DataFrame:
    """App rows of one class on the applications of one set, repeats kept."""
    members = bounded_broadcast(app_sets.filter(F.col("set_name") == set_name)
                                .select(F.col("application").alias("Application")).distinct())
    cohort = subscribers.filter(F.col(LABEL) == target).select(ID)
    return (app_usage.join(members, "Application", "left_semi")
            .join(cohort, ID, "left_semi"))


def join_feature_blocks(subscribers: DataFrame, blocks: list[DataFrame]) -> DataFrame:
    """Left-join feature blocks on the id and zero-fill their columns.

    Subscriber columns keep their nulls and the label is never filled; only
    block columns are zero-filled, whether missing because the subscriber had
    no facts or because the block value was null.
    """
    out = subscribers
    block_cols: list[str] = []
    for block in blocks:
        cols = [c for c in block.columns if c != ID]
        block_cols += cols
        out = out.join(block, ID, "left")
    return out.fillna(0.0, subset=block_cols) if block_cols else out
