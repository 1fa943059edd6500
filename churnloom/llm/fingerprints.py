"""Document fingerprints based on content-defined chunking, robust to insertions, deletions and moved passages.

A rolling gear hash of the last 16 bytes determines chunk boundaries, so an edit changes only nearby chunks.
Chunking is normalised: boundaries are rare below the target size and frequent above it (Xia et al., "FastCDC", 2016).
A fingerprint is the set of a text's chunks, each encoded as one integer that packs its digest and length.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from churnloom.llm.columns import map_texts

GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([value])) % 2**16 for value in range(256)], np.uint16
)
LENGTH_BITS = 12

_LENGTH_MASK = 2**LENGTH_BITS - 1
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker, with sizes in bytes.

    Boundaries are ``normalisation`` times less likely below the target size (``usual``), and more likely above it.
    """

    smallest: int = 16
    usual: int = 40
    largest: int = 160
    normalisation: int = 4

    def __post_init__(self):
        if not 0 < self.smallest <= self.usual <= self.largest <= _LENGTH_MASK:
            raise ValueError(f"Chunk sizes must rise from 1 to at most {_LENGTH_MASK}")

    def chunks(self, data: bytes) -> list[bytes]:
        # Compute h = 2h + GEAR_TABLE[byte] for all positions at once: each step doubles the number of bytes summed.
        hashes = GEAR_TABLE.take(np.frombuffer(data, np.uint8))
        for width in (1, 2, 4, 8):
            hashes[width:] += hashes[:-width] << width
        find_strict_boundary = (
            (hashes < 2**16 // (self.usual * self.normalisation)).tobytes().find
        )
        find_loose_boundary = (
            (hashes < 2**16 * self.normalisation // self.usual).tobytes().find
        )

        min_offset = self.smallest - 1
        target_size = self.usual
        max_size = self.largest
        data_size = len(data)
        chunks, start = [], 0
        while start < data_size:
            end = (
                find_strict_boundary(1, start + min_offset, start + target_size) + 1
                or find_loose_boundary(1, start + target_size, start + max_size) + 1
                or start + max_size
            )
            chunks.append(data[start:end])
            start = end
        return chunks

    def fingerprint(self, text: str) -> np.ndarray:
        entries = {
            xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk)
            for chunk in self.chunks(text.encode())
        }
        return np.sort(np.fromiter(entries, np.int64, len(entries)))


def chunk_fingerprint(
    text: Column | str = "text", chunker: Chunker = Chunker()
) -> Column:
    """Return a text's distinct chunk hashes as a sorted array, with each chunk's length in the low ``LENGTH_BITS``.

    Equal texts have equal fingerprints. Null or empty text yields an empty array, and very short text is one chunk.
    """
    return map_texts(lambda: chunker.fingerprint, "array<long>", text)


def _sum_chunk_bytes(chunks: Column | str) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(fingerprint: Column | str, reference: Column | str) -> Column:
    """Return the fraction of the bytes of ``fingerprint`` in chunks shared with ``reference``, from 0 to 1.

    An empty fingerprint scores 1 against another empty one, and 0 against any other.
    """
    shared_fraction = F.try_divide(
        _sum_chunk_bytes(F.array_intersect(fingerprint, reference)),
        _sum_chunk_bytes(fingerprint),
    )
    return F.coalesce(shared_fraction, (F.size(reference) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string of 16 hexadecimal digits per chunk."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
        )
    )
