"""Change history of a keyed table, computed for all batches of a change feed at once instead of replaying them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.changes import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    change_kind,
    classify_changes,
    get_latest_per_group,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import Slices
from tallyhouse.sources.scratch import materialize


def classify_feed(
    snapshot: DataFrame, feed: DataFrame, key: str, order_by: tuple[str, ...]
) -> DataFrame:
    """Add ``change_kind`` and ``changed_columns`` to every feed row.

    Each row is compared with the previous feed row for its key. The first feed row for a key is compared with all
    snapshot rows for that key.
    """
    value_cols = [name for name in snapshot.columns if name != key]
    slices = Slices.of(feed.where(F.col(key).isNotNull()), order_by, key)
    lagged_df = materialize(
        slices.with_columns(previous={"before": F.struct(*value_cols)}).rows
    )
    before = F.col("before")

    changed_cols = concat_matching_names(
        {name: ~F.col(name).eqNullSafe(before[name]) for name in value_cols}
    )
    subsequent_df = lagged_df.where(before.isNotNull()).withColumns(
        {
            "changed_columns": changed_cols,
            "change_kind": change_kind(F.lit(True), changed_cols.isNotNull()),
        }
    )
    first_df = classify_changes(snapshot, lagged_df.where(before.isNull()), key)
    null_key_df = feed.where(F.col(key).isNull()).withColumn(
        "change_kind", F.lit(INSERTED)
    )
    return union_by_name([subsequent_df, first_df, null_key_df]).select(
        *feed.columns, "change_kind", "changed_columns"
    )


def versions(
    snapshot: DataFrame, feed: DataFrame, key: str, order_by: tuple[str, ...]
) -> DataFrame:
    """Build the SCD Type 2 history of each key, with the batches in which each version started and ended.

    The snapshot must have unique keys and precedes the feed. The first ``order_by`` column is the batch number.
    """
    values = F.struct(*[name for name in snapshot.columns if name != key])
    batch_col = F.col(order_by[0])
    combined_df = union_by_name(
        [snapshot, feed.select(*snapshot.columns, *order_by)]
    ).where(F.col(key).isNotNull())
    version_starts = (
        Slices.of(combined_df, order_by, key)
        .with_columns(previous={"before": values})
        .where(~F.col("before").eqNullSafe(values))
        .with_columns(
            following={"to_delivery": batch_col}, running_total={"version_no": F.lit(1)}
        )
    )
    return version_starts.rows.select(
        key,
        F.col("version_no").cast("int"),
        *[name for name in snapshot.columns if name != key],
        batch_col.alias("from_delivery"),
        "to_delivery",
        F.col("to_delivery").isNull().alias("is_current"),
    )


def compute_upsert_metrics(
    snapshot: DataFrame, feed: DataFrame, key: str, order_by: tuple[str, ...]
) -> DataFrame:
    """Count the superseded, new, updated and unchanged rows of each batch, and the total rows after its upsert.

    The first ``order_by`` column is the batch number.
    """
    batch_col = order_by[0]
    values = F.struct(*[name for name in snapshot.columns if name != key])
    feed = feed.select(*snapshot.columns, *order_by)

    # This aggregation leaves at most one row per key and batch, which bounds the size of the window below.
    latest_df = get_latest_per_group(
        feed.where(F.col(key).isNotNull()),
        [key, batch_col],
        order_by,
        F.count("*").alias("copies"),
    )
    lagged_df = materialize(
        latest_df.withColumn(
            "before", F.lag(values).over(Window.partitionBy(key).orderBy(batch_col))
        )
    )
    before = F.col("before")
    classified_df = union_by_name(
        [
            lagged_df.where(before.isNotNull()).withColumn(
                "change_kind", change_kind(F.lit(True), before != values)
            ),
            classify_changes(snapshot, lagged_df.where(before.isNull()), key),
            feed.where(F.col(key).isNull()).withColumns(
                {"change_kind": F.lit(INSERTED), "copies": F.lit(1)}
            ),
        ]
    )

    kind = F.col("change_kind")
    batch_metrics = classified_df.groupBy(batch_col).agg(
        F.sum("copies").alias("incoming_rows"),
        F.sum(F.col("copies") - 1).alias("superseded_rows"),
        F.count_if(kind == INSERTED).alias("new_rows"),
        F.count_if(kind == UPDATED).alias("updated_rows"),
        F.count_if(kind == UNCHANGED).alias("unchanged_rows"),
    )
    snapshot_count = snapshot.agg(F.count("*")).scalar()
    return batch_metrics.withColumn(
        "total_rows", snapshot_count + F.sum("new_rows").over(Window.orderBy(batch_col))
    )
