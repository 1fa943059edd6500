"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces are distributed into groups of a few thousand sequences each. Each group is packed independently using
best fit followed by local search. The search moves pieces between underfull sequences, or swaps them one for one
or two for one, always in favour of the fuller sequence. This increases the sum of squared loads, concentrating
unused capacity in a few sequences until they are empty and can be removed.
"""

import heapq
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnloom.llm.columns import nest_columns, unnest_columns
from churnloom.operators.joins import shuffle_partitions
from churnloom.sources.scratch import materialize

Bin = list[int]
Bundle = tuple[int, ...]

_PIECES_PER_GROUP = 100_000
_SEQUENCE_BITS = 24
_SLACK_TOLERANCE = 0.001


def best_fit(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each length, in order, to the bin with the least remaining capacity that fits it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in lengths:
        index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(length)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bins


def _enumerate_bundles(lengths: Bin) -> set[Bundle]:
    """Return the distinct single lengths and pairs that can be moved out of a bin."""
    ordered = sorted(lengths)
    candidates = [
        length for i, length in enumerate(ordered) if i < 2 or length != ordered[i - 2]
    ]
    return {*combinations(candidates, 1), *combinations(candidates, 2)}


class _SwapCandidates:
    """Bundles available from open bins, indexed by total length. Stale entries are removed lazily on lookup."""

    def __init__(self, open_bins: dict[int, Bin]):
        self.open_bins = open_bins
        self.by_total: dict[int, list[tuple[int, Bundle]]] = {}
        self.totals: list[int] = []

    def add(self, donor: int, bundle: Bundle) -> None:
        if sum(bundle) not in self.by_total:
            insort(self.totals, sum(bundle))
        self.by_total.setdefault(sum(bundle), []).append((donor, bundle))

    def largest(
        self, min_exclusive: int, max_inclusive: int
    ) -> tuple[int, Bundle] | None:
        for i in range(
            bisect_right(self.totals, max_inclusive) - 1,
            bisect_right(self.totals, min_exclusive) - 1,
            -1,
        ):
            candidates = self.by_total[self.totals[i]]
            while candidates:
                donor, bundle = candidates[-1]
                donor_lengths = self.open_bins.get(donor, ())
                if all(
                    donor_lengths.count(length) >= bundle.count(length)
                    for length in bundle
                ):
                    return donor, bundle
                candidates.pop()
            del self.by_total[self.totals.pop(i)]
        return None


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from the emptier ones. Return whether any piece moved."""
    open_bins = {
        bin_id: lengths
        for bin_id, lengths in enumerate(bins)
        if 0 < sum(lengths) < capacity
    }
    singles = _SwapCandidates(open_bins)
    pairs = _SwapCandidates(open_bins)
    queue: list[tuple[int, int]] = []

    def enqueue_bin(bin_id: int, bundles: set[Bundle]) -> None:
        heapq.heappush(queue, (capacity - sum(bins[bin_id]), bin_id))
        for bundle in bundles:
            (singles if len(bundle) == 1 else pairs).add(bin_id, bundle)

    def find_best_swap(
        lengths: Bin, remaining: int
    ) -> tuple[Bundle, int, Bundle] | None:
        best, gain = None, 0
        for outgoing in [(), *_enumerate_bundles(lengths)]:
            for candidates in (singles, pairs) if len(outgoing) == 1 else (singles,):
                if candidate := candidates.largest(
                    sum(outgoing) + gain, sum(outgoing) + remaining
                ):
                    best = (outgoing, *candidate)
                    gain = sum(candidate[1]) - sum(outgoing)
                    if gain == remaining:
                        return best
        return best

    for bin_id in sorted(open_bins, key=lambda bin_id: -sum(bins[bin_id])):
        enqueue_bin(bin_id, _enumerate_bundles(bins[bin_id]))
    moved = False
    while queue:
        remaining, receiver = heapq.heappop(queue)
        if receiver not in open_bins or remaining != capacity - sum(bins[receiver]):
            continue
        lengths = open_bins.pop(receiver)
        while lengths and (swap := find_best_swap(lengths, capacity - sum(lengths))):
            outgoing, donor, incoming = swap
            previous_bundles = _enumerate_bundles(bins[donor])
            for bundle, source, destination in (
                (outgoing, lengths, bins[donor]),
                (incoming, bins[donor], lengths),
            ):
                for length in bundle:
                    source.remove(length)
                    destination.append(length)
            enqueue_bin(donor, _enumerate_bundles(bins[donor]) - previous_bundles)
            moved = True
    return moved


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Run local search until no swap increases the sum of squared loads or the bin count reaches its lower bound."""
    min_bins = -(-sum(map(sum, bins)) // capacity)
    bins = [list(lengths) for lengths in bins]
    while len(bins) > min_bins and _run_swap_pass(bins, capacity):
        bins = [lengths for lengths in bins if lengths]
    return bins


def pack_lengths(lengths: list[int], capacity: int) -> list[Bin]:
    """Pack with best-fit decreasing and local search, also trying the input order if too much slack remains.

    Best-fit decreasing places short pieces last, which can leave the search with only long pieces to swap.
    """
    bins = improve_packing(best_fit(sorted(lengths, reverse=True), capacity), capacity)
    if (len(bins) - 1) * capacity <= sum(lengths) * (1 + _SLACK_TOLERANCE):
        return bins
    return min(bins, improve_packing(best_fit(lengths, capacity), capacity), key=len)


def _compute_layout(lengths: list[int], capacity: int) -> np.ndarray:
    """Return a two-row array with each piece's bin id and its offset within that bin."""
    indices_by_length = defaultdict(list)
    for i, length in enumerate(lengths):
        indices_by_length[length].append(i)
    layout = np.zeros((2, len(lengths)), np.int64)
    for bin_id, bin_lengths in enumerate(pack_lengths(lengths, capacity)):
        offset = 0
        for length in sorted(bin_lengths, reverse=True):
            layout[:, indices_by_length[length].pop()] = bin_id, offset
            offset += length
    return layout


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_sequences: int = 4096
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and an ``offset``. Pieces are contiguous from offset 0.

    No sequence exceeds ``capacity``. Every row, including duplicates, is assigned once; empty input returns no rows.
    Raises ``ValueError`` if a length is null, below 1 or above the capacity. Rows are materialized once and assigned
    round-robin to groups of about ``group_sequences`` sequences, so repeated keys or text cannot cause skew. Each
    group wastes at most about one extra sequence compared with packing all rows together.
    """
    df = materialize(
        nest_columns(
            pieces, length=F.col("length"), serial=F.monotonically_increasing_id()
        ),
        "pieces",
    )
    has_valid_length = F.col("length").between(1, capacity)
    row_count, valid_count, total_tokens = df.agg(
        F.count("*"), F.count_if(has_valid_length), F.sum("length")
    ).first()
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_groups = 1 + max(
        (total_tokens or 0) // (capacity * group_sequences),
        row_count // _PIECES_PER_GROUP,
    )
    round_robin_index = F.col("serial") + F.hash(F.shiftright("serial", 33))
    # Set the partition count explicitly, or Spark would coalesce these small but CPU-heavy groups into one task.
    num_partitions = min(2 * num_groups, shuffle_partitions(df))
    partitioned = df.withColumn(
        "group", F.pmod(round_robin_index, num_groups)
    ).repartition(num_partitions, "group")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("serial")
        bin_ids, offsets = _compute_layout(group["length"].to_pylist(), capacity)
        sequence_ids = (group["group"][0].as_py() << _SEQUENCE_BITS) + bin_ids
        return group.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    schema = StructType(
        [*partitioned.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    return unnest_columns(
        partitioned.groupBy("group").applyInArrow(pack_group, schema),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` output to one row per sequence: ordered ``ids`` and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )
