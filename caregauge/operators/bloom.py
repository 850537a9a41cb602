"""A Bloom filter that drops rows map-side, before they are shuffled.

This is a blocked filter (Putze, Sanders and Singler, 2007): all of a key's bits fall in one eight-word block, at most
one per word, so testing a row takes a single lookup. The blocks are aggregated into a table and broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.operators.joins import distinct_keys

BITS_PER_KEY = 16
# Caps the broadcast bit array at 64 MB.
MAX_BLOCKS = 1 << 20
_WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with ``blocks`` blocks, in which each key sets ``hashes`` bits."""

    blocks: int
    hashes: int

    @classmethod
    def sized_for(cls, num_keys: int, most_blocks: int = MAX_BLOCKS) -> "BloomFilter":
        """Create a filter sized at ``BITS_PER_KEY``, capped at ``most_blocks``, with a hash count tuned to that size."""
        num_keys = max(num_keys, 1)
        num_blocks = min(math.ceil(num_keys * BITS_PER_KEY / BLOCK_BITS), most_blocks)
        return cls(
            num_blocks,
            min(
                max(round(math.log(2) * num_blocks * BLOCK_BITS / num_keys), 1),
                _WORDS_PER_BLOCK,
            ),
        )

    def false_positive_rate(self, num_keys: int) -> float:
        """Return the expected false positive rate, assuming a Poisson-distributed number of keys per block."""
        keys_per_block = num_keys / self.blocks
        p_unset = 1 - self.hashes / BLOCK_BITS
        p_all_unset = (
            math.exp(keys_per_block * (p_unset**bits - 1))
            for bits in range(self.hashes + 1)
        )
        return sum(
            (-1) ** bits * math.comb(self.hashes, bits) * prob
            for bits, prob in enumerate(p_all_unset)
        )

    def _hashed(self, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        keys_sql = ", ".join(keys)
        block_index = f"pmod(xxhash64({keys_sql}, 1), {self.blocks})"
        bit_hash = f"xxhash64({keys_sql}, 2)"
        return df.selectExpr("*", f"{block_index} AS _block", f"{bit_hash} AS _draw")

    def _mask(self, word: int) -> str:
        """Return SQL for a key's bitmask in one word. With fewer hashes than words, its hash selects the words used."""
        bit = f"shiftleft(1L, int(shiftright(_draw, {6 * word}) & 63))"
        is_used = f"((shiftright(_draw, {6 * _WORDS_PER_BLOCK}) + {word}) & {_WORDS_PER_BLOCK - 1}) < {self.hashes}"
        return bit if self.hashes == _WORDS_PER_BLOCK else f"if({is_used}, {bit}, 0L)"

    def blocks_of(self, build_df: DataFrame, *keys: str) -> DataFrame:
        """Build the non-empty blocks for the keys in ``build_df``. Keys containing a null never match and are skipped."""
        word_aggs = (
            F.expr(f"bit_or({self._mask(word)}) AS _bits{word}")
            for word in range(_WORDS_PER_BLOCK)
        )
        return (
            self._hashed(build_df.dropna(subset=keys), keys)
            .groupBy(F.expr("_block AS _filled"))
            .agg(*word_aggs)
        )

    def apply(
        self, df: DataFrame, build_df: DataFrame, *keys: str, how: str = "left_semi"
    ) -> DataFrame:
        """Return rows of ``df`` whose keys are in ``build_df``, plus false positives. ``left_anti`` returns the rest.

        Avoids an inner join because Spark would push a later semi or anti join, and its shuffle, below it.
        """
        if df.select(*keys).dtypes != build_df.select(*keys).dtypes:
            raise TypeError(
                f"the keys {', '.join(keys)} must have the same types on both sides, to hash alike"
            )
        conditions = [
            "_block = _filled",
            *(
                f"({self._mask(word)} & ~_bits{word}) = 0"
                for word in range(_WORDS_PER_BLOCK)
            ),
        ]
        blocks = F.broadcast(self.blocks_of(build_df, *keys))
        return (
            self._hashed(df, keys)
            .join(blocks, F.expr(" AND ".join(conditions)), how)
            .select(*df.columns)
        )


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, *keys: str, count: int | None = None
) -> DataFrame:
    """Drop most rows of ``df`` whose keys are not in ``build_df``. Must be followed by an exact join.

    ``count`` is the approximate number of distinct keys in ``build_df``, estimated with an extra scan if omitted.
    The false positive rate is about 0.1% up to 33 million keys and 8% at 100 million. Once it exceeds 50%, at about
    370 million keys, the filter isn't worth broadcasting and ``df`` is returned unchanged.
    """
    if count is None:
        count = build_df.agg(
            F.approx_count_distinct(F.xxhash64(*keys), rsd=0.1)
        ).first()[0]
    bloom = BloomFilter.sized_for(count)
    return (
        df
        if bloom.false_positive_rate(count) > 0.5
        else bloom.apply(df, build_df, *keys)
    )


def bloom_anti_join(df: DataFrame, exclude_df: DataFrame, *keys: str) -> DataFrame:
    """Run an exact anti join that shuffles only a Bloom filter's possible matches. Reads both sides more than once."""
    count = exclude_df.count()
    exclude_keys = distinct_keys(exclude_df, *keys)
    bloom = BloomFilter.sized_for(count)
    if bloom.false_positive_rate(count) > 0.5:
        return df.join(exclude_keys, list(keys), "left_anti").select(*df.columns)
    unmatched, candidates = (
        bloom.apply(df, exclude_df, *keys, how=how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(candidates.join(exclude_keys, list(keys), "left_anti"))
