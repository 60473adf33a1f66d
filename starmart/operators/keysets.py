"""Filter a large table by a set of keys without shuffling the whole table.

Key sets too large to broadcast are summarized in a Bloom filter of bounded size. Only rows that pass
the filter go on to an exact join, so false positives cost time but never affect the result.
"""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starmart.operators.frames import fits_broadcast
from starmart.operators.joins import join_null_safe, skew_safe_join
from starmart.sources.scratch import materialize

# Number of bits set per key, all within a single 64-bit word.
BITS_PER_KEY = 4
KEYS_PER_WORD = 4
MAX_WORDS = 2**20


class KeySet:
    """A key set backed by the materialized table `keys`. All columns form the join key; duplicates are allowed."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._on = keys.columns
        self._is_small = fits_broadcast(keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches without a shuffle.

        Null is treated as a regular key. Equal keys always land on the same side of the split, even across tables.
        """
        if self._is_small:
            return tuple(
                join_null_safe(rows, self._keys, self._on, how)
                for how in ("left_semi", "left_anti")
            )
        word_index, mask = self._place
        joined = self._hashed(rows).join(
            broadcast(self._filter), word_index == col("_word"), "left"
        )
        might_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
        return joined.filter(might_match).select(*rows.columns), joined.filter(
            ~might_match
        ).select(*rows.columns)

    def matching(
        self, rows: DataFrame, null_safe: bool = False, probe: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose key is in the set (an exact semi join). See `skew_safe_join` for the options."""
        candidates = rows if self._is_small else self.split(rows)[0]
        probe = rows if probe is None else probe
        return skew_safe_join(
            candidates,
            self._keys,
            self._on,
            "left_semi",
            null_safe=null_safe,
            probe=probe,
        )

    def others(self, rows: DataFrame, probe: DataFrame | None = None) -> DataFrame:
        """Return rows whose key is not in the set (an exact anti join). Null keys never match."""
        if self._is_small:
            return skew_safe_join(rows, self._keys, self._on, "left_anti")
        candidates, unmatched = self.split(rows)
        probe = rows if probe is None else probe
        return unmatched.unionByName(
            skew_safe_join(candidates, self._keys, self._on, "left_anti", probe=probe)
        )

    def _hashed(self, rows: DataFrame) -> DataFrame:
        key_columns = (
            col(field.name).cast(field.dataType) for field in self._keys.schema
        )
        return rows.withColumn("_hash", xxhash64(*key_columns))

    @cached_property
    def _place(self) -> tuple[Column, Column]:
        """Expressions for a key's word index in the Bloom filter and its bitmask within that word."""
        num_words = min(self._keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        key_hash = col("_hash")
        bit_positions = (
            shiftright(key_hash, 6 * bit).bitwiseAND(63).cast("int")
            for bit in range(BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        return pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    @cached_property
    def _filter(self) -> DataFrame:
        word_index, mask = self._place
        return materialize(
            self._hashed(self._keys)
            .groupBy(word_index.alias("_word"))
            .agg(bit_or(mask).alias("_bits"))
        )
