"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions. Each of the 255 bit prefixes has a context tree
whose nodes at depth d count the zeros and ones seen after a given d-byte context. A node's weighted
probability is the mean of its own Krichevsky-Trofimov (KT) estimate and the product of its
children's weighted probabilities, so the root is a mixture over every pruning of the tree.

Subtrees rooted at depth 2 are independent and are weighted in separate groups. Only the top two
levels, at most 255 * 257 nodes, are combined on the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from ledgerloom.llm.batches import sliding_uint64_view, sizes_to_offsets

DEPTHS = range(2, 7)

# This byte never occurs in valid UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"

_TOP_NODES = 256 * 256
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 4096))]
)


def byte_grams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Pack each byte and end-of-text symbol into an integer with its ``depth`` preceding bytes.

    Older bytes are less significant, so shifting a context right by one byte gives its parent.
    """
    encoded = texts.cast(pa.binary()).to_pylist()
    padded = (BOUNDARY * depth + text + BOUNDARY * (8 - depth) for text in encoded)
    grams = np.concatenate(
        [sliding_uint64_view(np.frombuffer(text, np.uint8)) for text in padded]
    )
    grams &= np.uint64(256 ** (depth + 1) - 1)
    offsets = sizes_to_offsets([len(text) + 1 for text in encoded])
    return pa.ListArray.from_arrays(offsets, grams.view(np.int64))


def compute_gram_log_probs(grams: DataFrame, depth: int) -> DataFrame:
    """Compute the log10 probability of each n-gram's last byte given its context.

    ``grams`` is a materialized table of ``byte_grams`` keys with their occurrence count (``seen``)
    and training count (``counted``), which may be zero. Returns ``key``, ``seen`` and ``log_prob``.
    """
    branches = grams.withColumn(
        "branch", shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    )
    branches = branches.groupBy("branch")

    def summarise(branch: pa.Table) -> pa.Table:
        roots = [levels[-1] for _, levels in _subtrees(branch, depth)]
        zeros, ones = np.hstack([root.counts for root in roots])
        parents = np.concatenate([root.nodes >> 8 for root in roots])
        log_weighted = np.concatenate([root.log_weighted for root in roots])
        return pa.table(
            {"node": parents, "zeros": zeros, "ones": ones, "below": log_weighted}
        )

    summaries = branches.applyInArrow(
        summarise, "node long, zeros double, ones double, below double"
    )
    top_nodes = summaries.groupBy("node").sum("zeros", "ones", "below").toArrow()
    mixture = grams.sparkSession.sparkContext.broadcast(_top_mixture(top_nodes))

    def predict(branch: pa.Table) -> pa.Table:
        top_contribution, subtree_weight = mixture.value
        log_prob = np.zeros(len(branch))
        for bit, levels in _subtrees(branch, depth):
            prob = 0.0
            for level in levels:
                prob = level.blend(bit, prob)
            parent = levels[-1].nodes[levels[-1].place] >> 8
            log_prob += np.log10(
                top_contribution[bit, parent] + subtree_weight[parent] * prob
            )
        return pa.table(
            {"key": branch["key"], "seen": branch["seen"], "log_prob": log_prob}
        )

    return branches.applyInArrow(predict, "key long, seen long, log_prob double")


class _Level(NamedTuple):
    """The nodes at one tree depth; ``place`` maps each input row to the node index on its path."""

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray
    place: np.ndarray

    def blend(
        self, bit: np.ndarray | int, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return the bit's probability by mixing the node's KT estimate with ``child_prob``."""
        estimate = ((self.counts + 0.5) / (self.counts.sum(axis=0) + 1))[
            bit, self.place
        ]
        weight = self.own_weight[self.place]
        return weight * estimate + (1 - weight) * child_prob


def _subtrees(
    branch: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, list[_Level]]]:
    """For each bit position, yield every n-gram's bit and the levels from the leaves to depth 2."""
    gram = branch["key"].to_numpy()
    count = branch["counted"].to_numpy()
    marked_byte = 256 | gram >> 8 * depth
    context = gram & (256**depth - 1)
    for shift in range(8):
        bit = marked_byte >> shift & 1
        prefix = marked_byte >> shift + 1
        counts = np.stack([count * (1 - bit), count * bit])
        yield bit, _weight_levels(
            prefix << 8 * depth | context, counts, None, depth - 1
        )


def _weight_levels(
    nodes: np.ndarray, counts: np.ndarray, log_weighted: np.ndarray | None, height: int
) -> list[_Level]:
    """Weight ``height`` levels bottom-up.

    ``log_weighted`` holds the children's log probabilities, or ``None`` when starting at leaves.
    """
    levels, node_indices = [], np.arange(len(nodes))
    for _ in range(height):
        nodes, inverse = np.unique(nodes, return_inverse=True)
        counts = np.stack([np.bincount(inverse, bit_counts) for bit_counts in counts])
        log_estimate = _log_kt(counts)
        if log_weighted is None:
            log_weighted = log_estimate
            own_weight = np.ones(len(nodes))
        else:
            log_norm = np.logaddexp(
                0, np.bincount(inverse, log_weighted) - log_estimate
            )
            log_weighted = log_estimate + log_norm - math.log(2)
            own_weight = np.exp(-log_norm)
        node_indices = inverse[node_indices]
        levels.append(_Level(nodes, counts, log_weighted, own_weight, node_indices))
        nodes = nodes >> 8
    return levels


def _top_mixture(top_nodes: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the top two levels' probability contribution and subtree weight per depth-1 node."""
    top_contribution = np.zeros((2, _TOP_NODES))
    subtree_weight = np.zeros(_TOP_NODES)
    nodes, zeros, ones, log_weighted = (
        column.to_numpy() for column in top_nodes.columns
    )
    level1, root = _weight_levels(nodes, np.stack([zeros, ones]), log_weighted, 2)
    for bit in (0, 1):
        top_contribution[bit, nodes] = root.blend(bit, level1.blend(bit, 0.0))
    subtree_weight[nodes] = (1 - level1.own_weight[level1.place]) * (
        1 - root.own_weight[root.place]
    )
    return top_contribution, subtree_weight


def _log_kt(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability for the given counts of zeros and ones."""
    doubled_args = np.vstack([2 * counts + 1, 2 * counts.sum(axis=0) + 2]).astype(
        np.int64
    )
    log_gamma = _LOG_GAMMA_OF_HALVES.take(doubled_args, mode="clip")
    exceeds_table = doubled_args >= len(_LOG_GAMMA_OF_HALVES)
    log_gamma[exceeds_table] = [
        math.lgamma(n / 2) for n in doubled_args[exceeds_table].tolist()
    ]
    return log_gamma[0] + log_gamma[1] - log_gamma[2] - math.log(math.pi)
