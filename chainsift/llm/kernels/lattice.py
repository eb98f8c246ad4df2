"""Forward-backward algorithm over the subword segmentation lattice (Kudo, ACL 2018)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from chainsift.llm.kernels.arrays import byte_view, lengths_to_offsets, ragged_indices

_SYMBOLS = 256
_NO_PIECE = -1

# Longer words are split into runs of this many bytes so probabilities don't underflow a double.
RUN_BYTES = 32

_Indexer = slice | np.ndarray


class PieceTrie:
    """A trie of vocabulary pieces with vectorized traversal. Node 0 is the root.

    Children are stored in one shared table, indexed by the parent's base offset plus the symbol.
    An invalid transition hits an empty slot or another node's child, and is detected by checking
    the parent.
    """

    def __init__(self, pieces: Sequence[bytes]):
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * _SYMBOLS + byte, len(transitions) + 1
                )
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.piece = np.full(len(transitions) + 1, _NO_PIECE)
        self.piece[terminal_nodes] = np.arange(len(pieces))

        parents, symbols = np.divmod(np.fromiter(transitions, np.int64), _SYMBOLS)
        min_symbol = np.full(len(self.piece), _SYMBOLS)
        max_symbol = np.full(len(self.piece), -1)
        np.minimum.at(min_symbol, parents, symbols)
        np.maximum.at(max_symbol, parents, symbols)
        offsets = _SYMBOLS + lengths_to_offsets(
            np.maximum(max_symbol - min_symbol + 1, 0)
        )
        self._base = offsets[:-1] - min_symbol
        self._parent = np.append(-1, parents)
        self._child = np.zeros(offsets[-1] + _SYMBOLS, np.int32)
        self._child[self._base[parents] + symbols] = np.arange(1, len(self.piece))

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the valid (node, symbol) transitions and the nodes they reach."""
        children = self._child.take(self._base.take(nodes) + symbols).astype(np.int64)
        matched = np.flatnonzero(self._parent.take(children) == nodes)
        return matched, children.take(matched)


def _append_no_piece_row(probabilities: np.ndarray) -> np.ndarray:
    """Append a row of zeros so that indexing with ``_NO_PIECE`` gives probability 0."""
    return np.concatenate([probabilities, np.zeros_like(probabilities[:1])])


class Lattice:
    """A segmentation lattice with a node per byte boundary and an edge per piece occurrence.

    The vocabulary must contain every single byte, so that every word has a segmentation.

    Nodes are ordered by offset within their run, and then by run, longest first. Edges for short
    pieces, which occur in nearly every run, therefore connect two contiguous slices of nodes.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = byte_view(words)
        word_idx, run_idx = ragged_indices(-(-np.diff(offsets) // RUN_BYTES))
        run_starts = offsets[word_idx] + run_idx * RUN_BYTES
        run_lengths = np.minimum(offsets[word_idx + 1] - run_starts, RUN_BYTES).astype(
            np.int8
        )
        order = np.argsort(-run_lengths, kind="stable")
        self._words = len(words)
        self._word = word_idx[order]
        run_starts, run_lengths = run_starts[order], run_lengths[order]

        run_counts = np.cumsum(np.bincount(run_lengths, minlength=1)[::-1])[::-1]
        symbols = [
            data.take(run_starts[:count] + pos)
            for pos, count in enumerate(run_counts[1:])
        ]
        self._stretches = lengths_to_offsets(run_counts)
        self._last = self._stretches[run_lengths] + np.arange(len(run_lengths))

        # Edges are grouped by piece length and start offset within the run, lowest offset first.
        self._edges: list[tuple[_Indexer, _Indexer, np.ndarray]] = []
        for start, num_runs in enumerate(run_counts[1:]):
            runs = np.arange(num_runs)
            nodes = np.zeros(num_runs, np.int64)
            for end in range(start + 1, len(run_counts)):
                runs = runs[: runs.searchsorted(run_counts[end])]
                matched, nodes = trie.step(
                    nodes[: len(runs)], symbols[end - 1].take(runs)
                )
                if not len(runs := runs.take(matched)):
                    break
                self._edges.append(
                    self._group(start, end, runs, trie.piece.take(nodes))
                )

    def _group(
        self, start: int, end: int, runs: np.ndarray, pieces: np.ndarray
    ) -> tuple[_Indexer, _Indexer, np.ndarray]:
        """Build the edges between two offsets, as index arrays if sparse or slices if dense."""
        src_start, dst_start, dst_end = self._stretches[[start, end, end + 1]]
        if 4 * len(runs) < dst_end - dst_start:
            valid = np.flatnonzero(pieces != _NO_PIECE)
            return src_start + runs[valid], dst_start + runs[valid], pieces[valid]
        dense = np.full(dst_end - dst_start, _NO_PIECE)
        dense[runs] = pieces
        return (
            slice(src_start, src_start + len(dense)),
            slice(dst_start, dst_end),
            dense,
        )

    def _forward(self, probabilities: np.ndarray) -> np.ndarray:
        alpha = np.zeros((self._stretches[-1], *probabilities.shape[1:]))
        alpha[: len(self._last)] = 1
        for starts, ends, pieces in self._edges:
            incoming = probabilities.take(pieces, axis=0)
            incoming *= alpha[starts]
            alpha[ends] += incoming
        return alpha

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of piece probabilities."""
        log_probs = np.log(
            self._forward(_append_no_piece_row(probabilities))[self._last]
        )
        return np.stack(
            [np.bincount(self._word, column, self._words) for column in log_probs.T]
        )

    def expected_uses(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under the posterior over segmentations."""
        probabilities = _append_no_piece_row(probabilities)
        alpha = self._forward(probabilities)
        beta = np.zeros_like(alpha)
        beta[self._last] = word_counts[self._word] / alpha[self._last]
        expected_counts = np.zeros(len(probabilities))
        for starts, ends, pieces in reversed(self._edges):
            outgoing = beta[ends] * probabilities[pieces]
            beta[starts] += outgoing
            np.add.at(expected_counts, pieces, alpha[starts] * outgoing)
        return expected_counts[:_NO_PIECE]
