"""Resolve dense clusters of near duplicates with one comparison per member.

The number of tiles is quadratic in bucket size, so each member of a large bucket is first compared with a single pivot.
Members within half the link distance of the pivot form its core, and the triangle inequality guarantees that they are
all linked to each other. Only pairs that do not share a core need tiled comparison, so the choice of pivots affects
the cost but never drops a link.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.classes import FOREST_SCHEMA
from tallyhouse.llm.runtime import lookup_corpus_results, map_values
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import create_literal_df, materialize


@dataclass(frozen=True)
class Crowds:
    """The ``members`` of shared buckets, each assigned a ``core``: its pivot if close enough, otherwise its own id.

    ``forest`` holds the links within cores. ``main_cores`` maps each large bucket's ``key`` to its largest core
    (``main_core``) and the number of bucket members in that core (``settled``).
    """

    members: DataFrame
    forest: DataFrame
    main_cores: DataFrame | None = None

    @classmethod
    def unsettled(cls, members: DataFrame) -> "Crowds":
        """Assign each member to its own core, so that every pair goes through tiled comparison."""
        return cls(
            members.withColumn("core", F.col("id")),
            create_literal_df(members.sparkSession, [], FOREST_SCHEMA),
        )

    @classmethod
    def settle(
        cls,
        members: DataFrame,
        core_filter: Callable[[DataFrame], DataFrame],
        block_size: int,
    ) -> "Crowds":
        """Find the cores in buckets larger than ``block_size``.

        ``core_filter`` takes (``id``, ``pivot``) rows and returns those in the core, with a ``copies`` column.
        """
        large_bucket_keys = F.filter(
            "buckets", lambda bucket: bucket["size"] > block_size
        )["key"]
        memberships = members.select("id", large_bucket_keys.alias("keys")).select(
            "*", F.explode("keys").alias("key")
        )
        if memberships.isEmpty():
            return cls.unsettled(members)

        cores = materialize(
            core_filter(_choose_pivots(memberships)).select(
                "id", F.col("pivot").alias("core"), "copies"
            )
        )
        core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("total"))
        forest = lookup(cores, core_sizes, "core", "inner").selectExpr(
            "id", "total - copies AS links", "core AS root"
        )
        core_by_id = cores.drop("copies")
        bucket_core_counts = (
            lookup_corpus_results(memberships, core_by_id, "id", "inner")
            .groupBy("key", "core")
            .count()
        )
        count_and_core = F.struct(
            F.col("count").alias("settled"), F.col("core").alias("main_core")
        )
        return cls(
            materialize(
                lookup_corpus_results(members, core_by_id, "id").withColumn(
                    "core", F.coalesce("core", "id")
                )
            ),
            forest.where("links > 0"),
            materialize(
                bucket_core_counts.groupBy("key")
                .agg(F.max(count_and_core).alias("main"))
                .select("key", "main.*")
            ),
        )


def filter_near_pivots(
    df: DataFrame,
    columns: Sequence[str],
    is_near: Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Keep rows whose ``columns`` are near those of their ``pivot``. A pivot assigned to another pivot has no core.

    ``is_near`` takes a table of those columns and the left and right row indices of each pair.
    """

    def compare_pairs(pairs: pa.ListArray) -> np.ndarray:
        member_indices = np.arange(0, 2 * len(pairs), 2)
        return is_near(
            pa.Table.from_struct_array(pairs.flatten()),
            member_indices,
            member_indices + 1,
        )

    df, values = materialize(df), F.struct(*columns)
    pivots = df.where(F.col("id") == F.col("pivot")).select(
        "pivot", values.alias("of_pivot")
    )
    paired = lookup(df, pivots, "pivot", "inner")
    return paired.where(
        map_values(compare_pairs, F.array(values, "of_pivot"), "boolean")
    ).drop("of_pivot", *columns)


def _choose_pivots(memberships: DataFrame) -> DataFrame:
    """Assign each item the most frequent candidate pivot: per bucket, the member that is in the most large buckets.

    This favors a member near the center of its cluster over an outlier that only shares a common passage with it.
    """
    central_id = F.min(F.struct(-F.size("keys"), "id"))["id"]
    candidate_pivots = materialize(
        memberships.groupBy("key").agg(central_id.alias("pivot"))
    )
    votes = lookup_corpus_results(
        memberships.drop("keys"), candidate_pivots, "key", "inner"
    )
    return votes.groupBy("id").agg(F.mode("pivot", deterministic=True).alias("pivot"))
