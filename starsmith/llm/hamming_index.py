"""MinHash signatures, and join keys for finding all signature pairs within a Hamming distance.

A signature keeps 16 bits of each MinHash value (Li and König, "b-bit minwise hashing", 2010), and
the distance between two signatures is the number of values that differ. Signatures are split into
chunks. If two differ in at most ``radius`` positions, then by the pigeonhole principle some chunk
has at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, "Fast search in Hamming space
with multi-index hashing", 2012). Each way of masking that many positions in a chunk is a pattern,
and each pattern produces a key, so two such signatures are guaranteed to share a key.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    shiftrightunsigned,
    substring,
    xxhash64,
)

_SYMBOL_DTYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing scheme. The defaults have a miss probability of 4e-6 at similarity 0.8."""

    chunks: int = 20
    chunk_length: int = 5
    chunk_errors: int = 1

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance that guarantees a shared key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        return sum(
            comb(self.length, errors) * (1 - similarity) ** errors * similarity**matches
            for matches, errors in enumerate(range(self.length, self.radius, -1))
        )

    def patterns(self) -> np.ndarray:
        """Return the signature positions that form each pattern's key."""
        positions = np.arange(self.length).reshape(self.chunks, -1).tolist()
        key_length = self.chunk_length - self.chunk_errors
        return np.array(
            [
                pattern
                for chunk in positions
                for pattern in combinations(chunk, key_length)
            ]
        )

    def with_keys(self, df: DataFrame) -> DataFrame:
        """Explode to one ``key`` per pattern; the key modulo the pattern count is its pattern index."""
        patterns = self.patterns()
        width = _SYMBOL_DTYPE.itemsize
        starts_sql = ", ".join(
            f"array({', '.join(map(str, row))})" for row in patterns * width + 1
        )
        symbols = (
            substring("signature", col("starts")[index], width)
            for index in range(patterns.shape[1])
        )
        key_hash = shiftrightunsigned(
            xxhash64(*symbols), len(patterns).bit_length() + 1
        )
        return (
            df.select(
                "*", posexplode(expr(f"array({starts_sql})")).alias("pattern", "starts")
            )
            .withColumn("key", key_hash * len(patterns) + col("pattern"))
            .drop("pattern", "starts")
        )


class SignatureHasher:
    """Computes and compares the MinHash signatures of an index on executors."""

    def __init__(self, index: HammingIndex):
        self._radius = index.radius
        self._patterns = index.patterns()
        coefficients = np.random.default_rng(0).integers(
            0, 1 << 32, (2, index.length, 1), np.uint32
        )
        self._factors = coefficients[0] | 1
        self._offsets = coefficients[1]

    def sign(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a set of 64-bit shingle hashes."""
        hashes = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._factors), (1 << 32) - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            permuted = self._factors * hashes[start : start + _SHINGLES_PER_BATCH]
            permuted += self._offsets
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes * self._factors[:, 0] >> 16).astype(_SYMBOL_DTYPE).tobytes()

    def close_pairs(
        self, probes: list[bytes], targets: list[bytes], key: int
    ) -> np.ndarray:
        """Return (probe, target) index pairs within the radius whose first shared key is ``key``.

        This ensures that a pair sharing multiple keys is reported only once.
        """
        matches = (
            _signatures_to_matrix(probes)[:, None, :]
            == _signatures_to_matrix(targets)[None, :, :]
        )
        pairs = np.argwhere(
            matches.sum(axis=2, dtype=np.uint16) >= matches.shape[2] - self._radius
        )
        pattern_matches = matches[pairs[:, 0], pairs[:, 1]][:, self._patterns.T].all(
            axis=1
        )
        return pairs[pattern_matches.argmax(axis=1) == key % len(self._patterns)]


def _signatures_to_matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), _SYMBOL_DTYPE).reshape(
        len(signatures), -1
    )
