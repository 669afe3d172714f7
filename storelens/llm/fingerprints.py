"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, the value of the text up to
there as a polynomial modulo a prime.  From it the hash of any span takes one
subtraction and one multiplication, so spans of two texts can be tested for
equality anywhere, and the longest common extension from two positions is found
by binary search.  Two primes together give 62-bit hashes.

A fingerprint is a hash of the whole text followed by the smallest hashes among
all spans of ``SPAN`` characters.  Equal texts have equal fingerprints; the
likeness of two fingerprints estimates the share of spans the texts have in common.
"""

from __future__ import annotations

import numpy as np

from storelens.llm.text_arrays import mix

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
SPAN = 16
KEPT = 32

_tables: dict[tuple[int, int], np.ndarray] = {}


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo ``prime``, kept and grown by doubling."""
    table = _tables.get((base, prime), np.ones(1, np.uint64))
    while len(table) < n:
        step = np.uint64(pow(base, len(table), prime))
        table = np.concatenate([table, table * step % np.uint64(prime)])
    _tables[base, prime] = table
    return table[:n]


class Prefixes:
    """Prefix arrays of one text; positions and lengths count code points."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        self.sums = []
        for base, prime in zip(BASES, PRIMES):
            total = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * _powers(base, prime, len(codes)) % np.uint64(prime), out=total[1:])
            self.sums.append(total % np.uint64(prime))

    def spans(self, starts: np.ndarray | slice, size: int) -> np.ndarray:
        """Hashes of the spans of ``size`` characters at ``starts``, which a slice names without copying."""
        ends = slice(starts.start + size, starts.stop + size) if isinstance(starts, slice) else starts + size
        out = np.uint64(0)
        for total, base, prime in zip(self.sums, BASES, PRIMES):
            p = np.uint64(prime)
            back = _powers(pow(base, -1, prime), prime, self.length + 1)[starts]
            out = (out << np.uint64(31)) | ((total[ends] + p - total[starts]) * back % p)  # below 2^63
        return out

    def common_extension(self, start: int, other: Prefixes, other_start: int) -> int:
        """Length of the longest equal run from ``start`` here and ``other_start`` there.

        Lengths double until the runs differ; a binary search follows, so a short run takes few steps.
        """
        low, high, reach = 0, min(self.length - start, other.length - other_start), 1
        while low < high:
            middle = min(reach, (low + high + 1) // 2)
            here, there = self.spans(np.array([start]), middle), other.spans(np.array([other_start]), middle)
            if here[0] == there[0]:
                low, reach = middle, 2 * reach
            else:
                high, reach = middle - 1, self.length
        return low

    def fingerprint(self) -> str:
        """Hexadecimal fingerprint; the empty text has one too."""
        whole = int(mix(self.spans(np.array([0]), self.length) ^ np.uint64(self.length))[0])
        size = min(SPAN, self.length)
        hashes = mix(self.spans(slice(0, self.length - size + 1), size)) >> np.uint64(32) if size else np.zeros(0, np.uint64)
        if len(hashes) > 64 * KEPT:  # the smallest are among those below a bound that leaves enough of them
            few = hashes[hashes < np.uint64((1 << 32) * 16 * KEPT // len(hashes))]
            few = np.unique(few)
            hashes = few if len(few) >= KEPT else np.unique(hashes)
        else:
            hashes = np.unique(hashes)
        return f"{whole:016x}" + "".join(f"{h:08x}" for h in hashes[:KEPT].tolist())


def likeness(left: str, right: str) -> float:
    """Estimated share of common spans of two fingerprinted texts: 0 to 1, and 1 for equal fingerprints."""
    if left == right:
        return 1.0
    a, b = ({f[i : i + 8] for i in range(16, len(f), 8)} for f in (left, right))
    smallest = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in smallest) / len(smallest) if smallest else 0.0
