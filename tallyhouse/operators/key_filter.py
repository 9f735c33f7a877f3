"""Bitmap-filtered joins that avoid shuffling stored rows whose keys aren't in the incoming batch.

Even when a batch is too large to broadcast, its keys fit in a bitmap of bounded size. Dense IDs get one bit each, so
the bitmap is exact. Sparse IDs are hashed to bits, and a join then eliminates the false positives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.operators.joins import HotKeys, lookup, union_by_name
from tallyhouse.sizing import fits_broadcast, is_small
from tallyhouse.sources.scratch import materialize

# A block holds 64 words of 64 bits, so this caps the bitmap at 32 MB.
MAX_BLOCKS = 1 << 16
_WORD_BITS, _BLOCK_BITS, _LAST = 6, 12, 63
_BITS_PER_HASHED_KEY = 32
_PASSES = "_passes"


class KeyFilter:
    """Prefilters lookups against a ``table`` that matches only some input rows. The bitmap is built on first use.

    ``tasks`` is the partition count for joining the table to the rows that pass the bitmap filter.
    """

    def __init__(self, table: DataFrame, key: str, tasks: int | None = None):
        self._table = table
        self._key = key
        self._tasks = tasks
        self._bitmap: _Bitmap | None = None

    def lookup(
        self, df: DataFrame, how: str = "left", hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Return the same result as ``joins.lookup``, shuffling only the rows that may have a match."""
        return self._join(df, self._table, how, hot_keys)

    def flag(
        self, df: DataFrame, name: str, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add a column that is true if the key is in the table and null otherwise. The table's keys must be unique."""
        bitmap = self._bitmap_for(df)
        if bitmap and bitmap.is_exact:
            return (
                bitmap.test(df)
                .withColumn(name, F.when(F.col(_PASSES), True))
                .drop(_PASSES)
            )
        return self._join(
            df, self._table.select(self._key, F.lit(True).alias(name)), "left", hot_keys
        )

    def tasks_for(self, df: DataFrame) -> int | None:
        """Return the partition count that a lookup of ``df`` requests, or None if Spark chooses it."""
        return self._tasks if self._bitmap_for(df) else None

    def _join(
        self, df: DataFrame, table: DataFrame, how: str, hot_keys: HotKeys | None
    ) -> DataFrame:
        bitmap = self._bitmap_for(df)
        if bitmap is None:
            return lookup(df, table, self._key, how, hot_keys)
        flagged_df = bitmap.test(df)
        candidate_df, unmatched_df = (
            flagged_df.where(F.col(_PASSES) == passes).drop(_PASSES)
            for passes in (True, False)
        )
        if bitmap.is_exact and how in ("left_semi", "left_anti"):
            return candidate_df if how == "left_semi" else unmatched_df
        joined = lookup(
            candidate_df,
            table,
            self._key,
            how,
            df if hot_keys is None else hot_keys,
            self._tasks,
        )
        return (
            union_by_name([joined, unmatched_df])
            if how in ("left", "left_anti")
            else joined
        )

    def _bitmap_for(self, df: DataFrame) -> "_Bitmap | None":
        """Return the bitmap, or None if a plain join is as cheap, keys aren't integers, or broadcasts are disabled."""
        has_integer_keys = all(
            isinstance(side.schema[self._key].dataType, IntegralType)
            for side in (df, self._table)
        )
        if (
            not has_integer_keys
            or is_small(df)
            or fits_broadcast(self._table)
            or not fits_broadcast(self._table.limit(0))
        ):
            return None
        self._bitmap = self._bitmap or _Bitmap.of(self._table, self._key)
        return self._bitmap


def count_keys(df: DataFrame, key: str) -> tuple[int, int]:
    """Return exact counts of distinct keys and of rows with a non-null key.

    Up to 64 adjacent integer IDs are packed into one word to reduce the shuffle size.
    """
    if not isinstance(df.select(key).schema[0].dataType, IntegralType):
        return tuple(df.agg(F.count_distinct(key), F.count(key)).first())
    block, word, bit = _bitmap_position(key, None)
    words = df.groupBy(block, word).agg(
        F.bit_count(F.bit_or(_bit_mask(bit))).alias("keys"), F.count(key).alias("rows")
    )
    distinct_count, non_null_count = words.agg(F.sum("keys"), F.sum("rows")).first()
    return distinct_count or 0, non_null_count or 0


@dataclass(frozen=True)
class _Bitmap:
    """A bitmap stored as its non-empty ``blocks``.

    Keys are hashed into ``hashed_bits`` positions, or used directly as positions if that is None.
    """

    key: str
    blocks: DataFrame
    hashed_bits: int | None

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "_Bitmap":
        keys_df = table.select(key).where(F.isnotnull(key))
        key_count, block_count = keys_df.agg(
            F.count("*"), F.approx_count_distinct(_bitmap_position(key, None)[0])
        ).first()
        hashed_bits = (
            None
            if block_count <= MAX_BLOCKS
            else min(key_count * _BITS_PER_HASHED_KEY, MAX_BLOCKS << _BLOCK_BITS)
        )
        block, word, bit = _bitmap_position(key, hashed_bits)
        words = keys_df.groupBy(block.alias("_block"), word.alias("word")).agg(
            F.bit_or(_bit_mask(bit)).alias("bits")
        )
        blocks = words.groupBy("_block").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")
        )
        all_words = F.transform(
            F.sequence(F.lit(0), F.lit(_LAST)),
            lambda index: F.try_element_at("set", index),
        )
        return cls(
            key,
            materialize(blocks.select("_block", all_words.alias("_words"))),
            hashed_bits,
        )

    @property
    def is_exact(self) -> bool:
        return self.hashed_bits is None

    def test(self, df: DataFrame) -> DataFrame:
        """Flag whether each row's bit is set. The key column is moved first, as in a join result."""
        block, word, bit = _bitmap_position(self.key, self.hashed_bits)
        is_set = F.getbit(F.get("_words", word), bit).eqNullSafe(1).alias(_PASSES)
        joined = df.join(F.broadcast(self.blocks), block == F.col("_block"), "left")
        return joined.select(*dict.fromkeys([self.key, *df.columns]), is_set)


def _bitmap_position(
    key: str, hashed_bits: int | None
) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block, and bit index within the word."""
    key_value = F.col(key).cast("long")
    position = F.pmod(F.xxhash64(key_value), hashed_bits) if hashed_bits else key_value
    word, bit = (
        part.bitwiseAND(_LAST).cast("int")
        for part in (F.shiftright(position, _WORD_BITS), position)
    )
    return F.shiftright(position, _BLOCK_BITS), word, bit


def _bit_mask(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)
