"""Group linked items into near-duplicate classes. Exact duplicates are counted but never compared."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

FOREST_SCHEMA = "id long, links long, root long"


@dataclass(frozen=True)
class Copies:
    """Items keyed by ``id`` and grouped into exact duplicates by ``digest``. A null digest never matches."""

    items: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Copies":
        """Materialize the items, dropping null ids and keeping the minimum row for each duplicate id."""
        min_row = F.min(F.struct(*[name for name in df.columns if name != "id"])).alias(
            "item"
        )
        items = materialize(
            df.where("id IS NOT NULL").groupBy("id").agg(min_row).select("id", "item.*")
        )
        groups = items.where("digest IS NOT NULL").groupBy("digest")
        return cls(
            items,
            materialize(
                groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            ),
        )

    @property
    def originals(self) -> DataFrame:
        """The item with the minimum id in each duplicate group, with the group size as ``copies``."""
        return self.items.drop("digest").join(self.groups.drop("digest"), "id")

    def classes(self, forest: DataFrame) -> DataFrame:
        """Return each item's ``id``, ``n_links``, ``class_id`` (the minimum id in its component) and ``kept`` flag.

        ``forest`` may have multiple rows per original, each with a partial ``links`` count and a reachable ``root``.
        """
        forest = materialize(
            forest.groupBy("id", "root").agg(F.sum("links").alias("links"))
        )
        roots = connected_components(forest.select("id", "root")).withColumnRenamed(
            "node", "id"
        )
        link_counts = forest.groupBy("id").agg(F.sum("links").alias("links"))
        by_digest = self.groups.join(
            link_counts.join(roots, "id", "left"), "id", "left"
        ).select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "id").alias("class_id"),
        )
        class_id = F.coalesce("class_id", "id")
        return lookup(
            self.items.select("id", "digest"), by_digest.where("n_links > 0"), "digest"
        ).select(
            "id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            class_id.alias("class_id"),
            (class_id == F.col("id")).alias("kept"),
        )


def build_spanning_forest(
    items: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate the links between (``id``, ``copies``) rows into one ``FOREST_SCHEMA`` row per linked item."""
    ids = items["id"].to_numpy()
    copies = items["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(left, right), copies[np.append(right, left)], len(ids)
    ).astype(np.int64)
    is_linked = link_counts > 0
    return pa.table(
        {
            "id": ids[is_linked],
            "links": link_counts[is_linked],
            "root": find_component_roots(ids, left, right)[is_linked],
        }
    )


def find_component_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's connected component, given edges between indices ``left`` and ``right``."""
    src = np.append(left, right)
    dst = np.append(right, left)
    id_order = np.argsort(ids)
    min_rank = np.argsort(id_order)
    while (min_rank[left] != min_rank[right]).any():
        np.minimum.at(min_rank, src, min_rank[dst])
        min_rank = min_rank[id_order[min_rank]]
    return ids[id_order[min_rank]]
