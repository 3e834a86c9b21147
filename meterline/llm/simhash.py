"""SimHash fingerprints and multi-index keys for word windows, using only DataFrame functions.

Bit b of a fingerprint is the majority vote of bit b across the window's feature hashes (Charikar,
2002). Each feature is a (word, position) pair, so a frequent word cannot dominate the vote.

All 64 majority votes are computed at once by a tree of bitwise full adders, which Spark compiles to
straight-line code. This avoids exploding to one row per word or bit, and requires no shuffle.
"""

import hashlib
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit, shiftleft, shiftrightunsigned, xxhash64

# Sizes are odd to avoid tied votes. The largest has the form 2^k - 1, so full adders suffice.
# The next such size would exceed the JVM's 8000-byte method size limit for JIT compilation.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31)
_VOTES = WINDOW_SIZES[-1]


def with_fingerprint(windows: DataFrame) -> DataFrame:
    """Replace the `hashes` array with the `fingerprint` of `size` elements from index `start`."""
    other_cols = [name for name in windows.columns if name != "hashes"]
    df = windows.selectExpr(*other_cols, "slice(hashes, start + 1, size) AS hashes")
    layer = {1: [_vote(position) for position in range(_VOTES)]}
    majority = (_VOTES + 1) // 2
    while majority not in layer:
        cols_by_weight = {
            w: [f"wire_{w}_{i}" for i in range(len(layer[w]))] for w in layer
        }
        exprs = [
            f"{sql} AS {name}"
            for w in layer
            for sql, name in zip(layer[w], cols_by_weight[w])
        ]
        df, layer = df.selectExpr(*other_cols, *exprs), _adder_layer(cols_by_weight)
    return df.selectExpr(*other_cols, f"{layer[majority][0]} AS fingerprint")


def block_keys(fingerprint: Column, size: Column, radius: int) -> Column:
    """Split a fingerprint into `radius + 1` bit blocks and return one key per block.

    Fingerprints within Hamming distance `radius` have an identical block, so they share a key.
    """
    bounds = [64 * block // (radius + 1) for block in range(radius + 2)]
    blocks = [
        shiftrightunsigned(shiftleft(fingerprint, start), 64 - (end - start))
        for start, end in pairwise(bounds)
    ]
    return array(*[xxhash64(size, lit(i), bits) for i, bits in enumerate(blocks)])


def _vote(position: int) -> str:
    """Return a SQL expression for the salted word hash at `position`.

    Positions past the window are padded alternately with all zeros and all ones, which cancel out.
    """
    salt = int.from_bytes(hashlib.sha256(bytes([position])).digest()[:8], signed=True)
    return f"coalesce(get(hashes, {position}), {-(position % 2) ^ salt}L) ^ {salt}L"


def _adder_layer(cols_by_weight: dict[int, list[str]]) -> dict[int, list[str]]:
    """Reduce each triple of equal-weight columns to a sum and a carry of twice the weight."""
    layer = defaultdict(list)
    for weight, names in cols_by_weight.items():
        for a, b, c in zip(names[0::3], names[1::3], names[2::3]):
            layer[weight].append(f"{a} ^ {b} ^ {c}")
            layer[2 * weight].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
        layer[weight] += names[len(names) // 3 * 3 :]
    return layer
