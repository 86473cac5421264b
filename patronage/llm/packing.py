"""Pack documents into variable-length training sequences without unnecessary truncation.

A document is split into pieces only if it exceeds the maximum sequence length. Pieces are
hash-partitioned into groups of bounded size, and each group is packed with best-fit decreasing, as
in Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Open sequences of every length
are considered for each piece. If none has room, a new one is opened at the length with the lowest
cost per token. Finally, each sequence is shrunk to the cheapest length that fits its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from patronage.llm.corpus import stored

_PLAN_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, offset long, capacity long"


def estimate_sequence_costs(
    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192)
) -> dict[int, float]:
    """Estimate each sequence length's cost in tokens from fixed, linear and attention terms."""
    return {capacity: 128 + capacity + capacity**2 / 32768 for capacity in capacities}


def plan_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_size: int = 10_000,
) -> DataFrame:
    """Assign every token of every document to a position in a training sequence.

    Rows with a null id or no tokens are dropped. Pieces of equal size are placed in id order.
    Duplicate rows are not removed, so each copy is packed.

    Args:
        lengths: `doc_id` and `n_tokens`, as returned by `tokens.count_tokens`.
        costs: cost of each allowed sequence length. Defaults to `estimate_sequence_costs()`.
        group_size: approximate number of pieces packed together. Each group adds some padding.

    Returns:
        One row per piece, mapping the `n_tokens` tokens at `token_start` of `doc_id` to `offset`
        in `sequence_id`, whose length is `capacity`. Sequence ids are unique but not consecutive.
    """
    costs = dict(
        sorted((estimate_sequence_costs() if costs is None else costs).items())
    )
    if not costs or min(costs) < 1 or group_size < 1:
        raise ValueError("sequence lengths and group_size must be positive")
    max_capacity = max(costs)
    valid_docs = stored(
        lengths.select("doc_id", "n_tokens").dropna().filter(col("n_tokens") > 0)
    )
    starts = sequence(lit(0).cast("long"), col("n_tokens") - 1, lit(max_capacity))
    pieces = valid_docs.withColumn("token_start", explode(starts)).select(
        col("doc_id").cast("long"),
        "token_start",
        least(col("n_tokens") - col("token_start"), lit(max_capacity)).alias(
            "n_tokens"
        ),
    )
    num_groups = max(1, -(-pieces.count() // group_size))

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        order = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        group = group.sort_by(order).drop_columns("group")
        bins, offsets, capacities = pack_best_fit(group["n_tokens"].to_pylist(), costs)
        return (
            group.append_column(
                "sequence_id", pa.array((key[0].as_py() << 32) + np.array(bins))
            )
            .append_column("offset", pa.array(offsets))
            .append_column("capacity", pa.array(capacities).take(bins))
        )

    bucketed = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "token_start"), lit(num_groups))
    )
    return bucketed.groupBy("group").applyInArrow(pack_group, _PLAN_SCHEMA)


def fill_sequences(plan: DataFrame, encoded: DataFrame, padding: int = 0) -> DataFrame:
    """Build training sequences from a packing plan and the output of `tokens.encode`.

    Returns:
        One row per sequence, with `tokens` padded to `capacity` and the `doc_ids` and `offsets` of
        its pieces, which a trainer can use to mask cross-document attention.
    """
    piece = F.slice(
        "tokens", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    pieces = sort_array(collect_list(struct("offset", "doc_id", piece.alias("tokens"))))
    tokens = flatten("pieces.tokens")
    pad_tokens = array_repeat(
        lit(padding), (col("capacity") - F.size(tokens)).cast("int")
    )
    return (
        plan.join(encoded, "doc_id")
        .groupBy("sequence_id", "capacity")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            "capacity",
            concat(tokens, pad_tokens).alias("tokens"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack by best fit and return each piece's bin and offset, and each bin's final capacity."""
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    remaining_tokens = sum(sizes)

    def choose_capacity(min_capacity: int, max_tokens: int) -> int:
        candidates = (capacity for capacity in costs if capacity >= min_capacity)
        return min(
            candidates, key=lambda capacity: costs[capacity] / min(capacity, max_tokens)
        )

    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = choose_capacity(size, max_tokens=remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, [choose_capacity(load, max_tokens=load) for load in loads]
