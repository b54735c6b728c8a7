"""Viterbi decoding over the lattice of all pieces that match a text, using max-plus algebra.

In a unigram model, a piece's weight is its score. A BPE model has no path scores, but a piece
sequence is the BPE encoding if and only if every adjacent pair re-encodes to itself in isolation.
Assigning weight 0 to such pairs and -inf to all others leaves a single finite-weight path, which
matches the SentencePiece output.
"""

from functools import lru_cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from screenreach.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten,
    to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    is_utf8_char_start,
)
from screenreach.llm.piece_model import TEXT_SEPARATOR, PieceModel, piece_model
from screenreach.llm.pre_tokens import mark_pre_token_starts, split

LATTICE_BYTES = 1 << 17
PAIR_CACHE_BITS = 21


class TransferMatrix(NamedTuple):
    """Best path weights across a text chunk, from each entry state to each exit state.

    A boundary state consists of the piece covering the last byte before the boundary and its
    overhang, the number of bytes it extends past the boundary. States are packed as
    ``piece << 16 | overhang``.
    """

    entries: np.ndarray
    exits: np.ndarray
    weights: np.ndarray


def get_overhang(state: np.ndarray) -> np.ndarray:
    """Return the number of bytes each state's piece extends past the boundary."""
    return state & 0xFFFF


class _BestPaths(NamedTuple):
    """Weight, first piece and last piece of each best path, indexed by ``origin + prefix size``."""

    origins: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _is_unigram_model(model: PieceModel) -> bool:
    """Return whether this is a unigram model, the only type that supports n-best encoding."""
    try:
        return bool(model.processor.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


class Lattice:
    """Vectorised Viterbi decoder for batches of strings."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._none = model.processor.unk_id()
        self._sizes = np.array([len(spelling.encode()) for spelling in model.spellings])
        # Like a text boundary, a byte-fallback piece places no constraint on adjacent pieces.
        self._as_neighbour = np.where(
            self._sizes > 0, np.arange(len(self._sizes)), self._none
        )
        self._sizes[model.byte_ids] = 1
        self._scores = None
        if _is_unigram_model(model):
            self._scores = np.array(
                list(map(model.processor.get_score, range(len(self._sizes))))
            )
        self._known_pairs = np.full(1 << PAIR_CACHE_BITS, -1)

        prefixes = {
            piece[:end] for piece in model.piece_ids for end in range(len(piece) + 1)
        }
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.array(
            [model.piece_ids.get(prefix, self._none) for prefix in nodes]
        )

    def _stays_apart(self, pair: int) -> bool:
        spellings = self._model.spellings
        pieces = [piece for piece in divmod(pair, len(spellings)) if spellings[piece]]
        return (
            self._model.encode_alone("".join(spellings[piece] for piece in pieces))
            == pieces
        )

    def _weigh(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the transition weight of each piece given the previous piece."""
        if self._scores is not None:
            return self._scores[pieces]
        pairs = prev_pieces * len(self._sizes) + pieces
        slots = (
            pairs.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - PAIR_CACHE_BITS)
        ).view(np.int64)
        cached = self._known_pairs[slots]
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            new_entries = new_pairs << 1 | [
                self._stays_apart(pair) for pair in new_pairs.tolist()
            ]
            cached[misses] = self._known_pairs[slots[misses]] = new_entries[inverse]
        return np.where(cached & 1, 0.0, -np.inf)

    def _edges(
        self, data: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start offset and piece id, given the end of each byte's string."""
        is_char_start = is_utf8_char_start(data)
        starts = np.flatnonzero(is_char_start)
        nodes, edges = np.zeros_like(starts), []
        matched = np.zeros(len(data), bool)
        for depth in count():
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + depth]) + 1
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces != self._none)
            edges.append((starts[terminal], pieces[terminal]))
            matched[edges[-1][0]] = True
            active = np.flatnonzero((nodes > 0) & (starts + depth + 1 < ends[starts]))
            starts, nodes = starts[active], nodes[active]
            if not len(starts):
                break
        unmatched = np.flatnonzero(
            ~matched[is_char_start][np.cumsum(is_char_start) - 1]
        )
        edges.append((unmatched, self._model.byte_ids[data[unmatched]]))
        return tuple(map(np.concatenate, zip(*edges)))

    def _forward(self, data: np.ndarray, offsets: np.ndarray) -> _BestPaths:
        """Run the Viterbi forward pass on all strings at once, one byte per step."""
        string_idx = offsets_to_parent_indices(offsets)
        starts, pieces = self._edges(data, offsets[1:][string_idx])
        string_idx = string_idx[starts]
        steps = starts - offsets[string_idx]
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        sources = (starts + string_idx)[order]
        pieces = pieces[order]

        origins = offsets + np.arange(len(offsets))
        weight = np.full(origins[-1], -np.inf)
        weight[origins[:-1]] = 0
        first_piece, last_piece = np.full((2, origins[-1]), self._none)
        for low, high in pairwise(find_run_offsets(steps[order]).tolist()):
            source = sources[low:high]
            piece = pieces[low:high]
            target = source + self._sizes[piece]
            candidate_weight = weight[source] + self._weigh(last_piece[source], piece)
            improved = np.flatnonzero(candidate_weight > weight[target])
            target, piece = target[improved], piece[improved]
            weight[target], last_piece[target] = candidate_weight[improved], piece
            first_piece[target] = first_piece[source[improved]] if low else piece
        return _BestPaths(origins, weight, first_piece, last_piece)

    def _backtrace(self, strings: pa.Array) -> pa.Array:
        """Return the pieces on each string's best path as packed 32-bit ids."""
        paths = self._forward(*flatten(strings))
        on_path = np.zeros(len(paths.last), bool)
        cursors = paths.origins[1:] - 1
        while len(cursors := cursors[paths.last[cursors] != self._none]):
            on_path[cursors] = True
            cursors = cursors - self._sizes[paths.last[cursors]]
        ends = np.flatnonzero(on_path)
        return to_binary_array(
            paths.last[ends].astype(np.int32), np.searchsorted(ends, paths.origins)
        )

    def best_paths(self, normalised_texts: pa.Array) -> pa.Array:
        """Return the token ids of each text.

        No piece spans a pre-token boundary, so each distinct pre-token is encoded only once.
        """
        data, offsets = flatten(normalised_texts)
        pre_token_offsets, text_offsets = split(data, offsets, self._model.cuts)
        dict_array = to_binary_array(data, pre_token_offsets).dictionary_encode()
        bounds = find_run_offsets(
            flatten(dict_array.dictionary)[1][:-1] // LATTICE_BYTES
        )
        paths = [
            self._backtrace(dict_array.dictionary[low:high])
            for low, high in pairwise(bounds)
        ]
        ids, id_offsets = flatten(
            pa.chunked_array(paths, pa.binary()).take(dict_array.indices), np.int32
        )
        return to_list_array(ids, id_offsets[text_offsets])

    def transfer(
        self, left_context: bytes, chunk: bytes, right_context: bytes
    ) -> TransferMatrix:
        """Compute a chunk's transfer matrix, up to an additive constant.

        Requires one piece length of context on each side.
        """
        entries = [self._none << 16]
        for start in range(len(left_context)):
            for overhang in range(start + 2):
                piece = self._model.piece_ids.get(
                    left_context[start:] + chunk[:overhang]
                )
                if piece is not None:
                    entries.append(piece << 16 | overhang)
        entries = np.unique(entries)

        # Skip the text between the first and last split point: it adds a constant to every cell.
        splits = np.flatnonzero(
            mark_pre_token_starts(np.frombuffer(chunk, np.uint8), self._model.cuts)
        )
        if len(splits):
            chunk = chunk[: splits[0]] + TEXT_SEPARATOR.encode() + chunk[splits[-1] :]
        starts, string_idx = np.unique(get_overhang(entries), return_inverse=True)
        paths = self._forward(
            *flatten(pa.array([chunk[offset:] + right_context for offset in starts]))
        )

        overhangs = np.arange(len(right_context) + 1)
        ends = (paths.origins[:-1] + len(chunk) - starts)[string_idx, None] + overhangs
        row, overhang = np.nonzero(self._sizes[paths.last[ends]] > overhangs)
        ends = ends[row, overhang]
        states = self._as_neighbour[paths.last[ends]] << 16 | overhang
        exits, column = np.unique(states, return_inverse=True)
        weights = np.full((len(entries), len(exits)), -np.inf)
        weights[row, column] = paths.weight[ends]
        if self._scores is None:
            weights[row, column] += self._weigh(entries[row] >> 16, paths.first[ends])
        return TransferMatrix(entries, exits, weights)

    def boundary_states(self, matrices: list[TransferMatrix]) -> np.ndarray:
        """Return the best path's state at the start of the text and after each chunk."""
        product = _MaxPlusProduct(matrices)
        entry = self._none << 16
        weights = product.matrix.weights[np.searchsorted(product.matrix.entries, entry)]
        return np.array(
            [entry, *product.exits(entry, product.matrix.exits[weights.argmax()])]
        )


class _MaxPlusProduct:
    """Max-plus product of consecutive transfer matrices, computed by balanced tree reduction."""

    def __init__(self, matrices: list[TransferMatrix]) -> None:
        self.matrix, self._halves = matrices[0], None
        if len(matrices) > 1:
            mid = len(matrices) // 2
            self._halves = _MaxPlusProduct(matrices[:mid]), _MaxPlusProduct(
                matrices[mid:]
            )
            left, right = (child.matrix for child in self._halves)
            _, incoming, outgoing = self._meeting()
            weights = (incoming[:, :, None] + outgoing).max(axis=1)
            self.matrix = TransferMatrix(left.entries, right.exits, weights)

    def _meeting(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the states shared by both halves, with their incoming and outgoing weights."""
        left, right = (child.matrix for child in self._halves)
        states, columns, rows = np.intersect1d(
            left.exits, right.entries, return_indices=True
        )
        return states, left.weights[:, columns], right.weights[rows]

    def exits(self, entry_state: int, exit_state: int) -> list[int]:
        """Return the state after each chunk on the best path between the given states."""
        if not self._halves:
            return [exit_state]
        states, incoming, outgoing = self._meeting()
        row = np.searchsorted(self.matrix.entries, entry_state)
        column = np.searchsorted(self.matrix.exits, exit_state)
        mid_state = states[(incoming[row] + outgoing[:, column]).argmax()]
        return self._halves[0].exits(entry_state, mid_state) + self._halves[1].exits(
            mid_state, exit_state
        )


@lru_cache(maxsize=2)
def lattice(proto: bytes) -> Lattice:
    """Return the lattice for a serialised model, cached per process."""
    return Lattice(piece_model(proto))
