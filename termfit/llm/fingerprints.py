"""One-permutation MinHash document fingerprints, as column expressions that need no shuffle.

Every shingle is hashed once. The top bits of its hash select a bin, which keeps its minimum hash
(Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe
sequence (Shrivastava, 2017). Only a few low bits of each bin are stored (Li and König, 2010).
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from termfit.errors import InvalidSettingsError
from termfit.llm.expressions import let

# An empty bin probes this many bins before falling back to its top-ranked non-empty bin.
_N_PROBES = 12


@dataclass(frozen=True)
class MinHash:
    """A MinHash text fingerprinter. Fingerprints are comparable only if their settings match.

    Attributes:
        n_words: Words per shingle. A shorter text is treated as a single shingle.
        n_bins: Number of bins, a power of two. Similarity error is about ``0.5 / sqrt(n_bins)``.
        n_bits: Bits stored per bin: 1, 2, 4, 8 or 16.
    """

    n_words: int = 5
    n_bins: int = 256
    n_bits: int = 4

    def __post_init__(self):
        fills_longs = (
            self.n_bits in (1, 2, 4, 8, 16) and self.n_bins * self.n_bits >= 64
        )
        if self.n_words < 1 or self.n_bins.bit_count() != 1 or not fills_longs:
            raise InvalidSettingsError(
                f"{self} does not give a whole number of 64-bit words"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a whole text, packed into an array of longs.

        Case and the amount of ASCII whitespace are ignored. Null, empty and whitespace-only texts
        all get the fingerprint of the empty shingle.
        """
        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        minima = self._bin_minima(let(words, self._shingle_hashes))
        return let(let(minima, self._densify), self._pack)

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, of two fingerprints' shingle sets."""
        low_bit_mask = sum(1 << bit for bit in range(0, 64, self.n_bits))
        signed_mask = lit(low_bit_mask - (low_bit_mask >> 63 << 64)).cast("long")

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted = (
                shiftrightunsigned(x.bitwiseXOR(y), bit) for bit in range(self.n_bits)
            )
            return bit_count(
                reduce(lambda p, q: p.bitwiseOR(q), shifted).bitwiseAND(signed_mask)
            )

        distance = aggregate(
            zip_with(a, b, count_mismatches), lit(0), lambda acc, n: acc + n
        )
        # Different minima still collide in their stored bits with probability 2**-n_bits.
        random_distance = self.n_bins * (1 - 2.0**-self.n_bits)
        return when(distance > random_distance, 0.0).otherwise(
            1 - distance / random_distance
        )

    @property
    def _offset_bits(self) -> int:
        """The number of bits that follow the bin index in a 63-bit hash."""
        return 63 - int(math.log2(self.n_bins))

    @property
    def _last_offset(self) -> int:
        """The maximum offset within a bin, used as the sentinel for an empty bin."""
        return 2**self._offset_bits - 1

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (self.n_words - 1), lit(1)))
        return transform(
            starts,
            lambda i: shiftrightunsigned(xxhash64(F.slice(words, i, self.n_words)), 1),
        )

    def _bin(self, hash_value: Column) -> Column:
        return shiftright(hash_value, self._offset_bits)

    def _bin_minima(self, hashes: Column) -> Column:
        """Return the minimum hash of each bin, or null for an empty bin."""

        def keep_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda h, i: ~self._bin(h).eqNullSafe(self._bin(get(ordered, i - 1))),
            )

        max_offset = self._last_offset
        sentinels = sequence(lit(max_offset), lit(2**63 - 1), lit(max_offset + 1))
        minima = let(sort_array(concat(hashes, sentinels)), keep_first_per_bin)
        return transform(
            minima, lambda h: when(h.bitwiseAND(max_offset) != max_offset, h)
        )

    def _densify(self, minima: Column) -> Column:
        def fill_empty_bins(non_empty: Column) -> Column:
            def densify_bin(minimum: Column, idx: Column) -> Column:
                probes = (
                    pmod(F.hash(idx, lit(n)), self.n_bins) for n in range(_N_PROBES)
                )
                ranked = transform(
                    non_empty, lambda h: array(xxhash64(idx, self._bin(h)), h)
                )
                fallbacks = (
                    *(get(minima, probe) for probe in probes),
                    array_min(ranked)[1],
                )
                # Rehash with the bin index so collisions of a copied value are independent per bin.
                return xxhash64(coalesce(minimum, *fallbacks), idx)

            return transform(minima, densify_bin)

        return let(array_compact(minima), fill_empty_bins)

    def _pack(self, values: Column) -> Column:
        def append(word: Column, value: Column) -> Column:
            return shiftleft(word, self.n_bits).bitwiseOR(
                value.bitwiseAND(2**self.n_bits - 1)
            )

        step = 64 // self.n_bits
        zero = lit(0).cast("long")
        starts = sequence(lit(1), lit(self.n_bins), lit(step))
        return transform(
            starts, lambda i: aggregate(F.slice(values, i, step), zero, append)
        )
