"""Unigram models over a fixed subword vocabulary, marginalised over all segmentations of a text.

The model follows Kudo, "Subword Regularization" (2018). Pieces are byte strings and include every single byte,
so any text can be encoded. Words are prefixed with a space, and the empty word, which marks the end of a text,
is encoded as a line feed. Pieces never span words, so a text's probability is the product of its word probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.text import chunk_ranges, map_chunks, indices_within_runs, utf8_bytes

MAX_LATTICE_CELLS = 2**18
PRIOR_PIECES = 1000.0
# Expected counts are summed as integer multiples of this unit, so the model does not depend on partitioning.
COUNT_UNIT = 2.0**-12


class PieceVocabulary:
    """Subword pieces with their initial log-probabilities, and a trie for matching them in text."""

    def __init__(self, log_scores: Mapping[bytes, float]):
        min_score = min(log_scores.values(), default=0.0)
        log_scores = {bytes([byte]): min_score for byte in range(256)} | dict(
            log_scores
        )
        scores = np.array(list(log_scores.values()))
        self.log_prior = scores - np.logaddexp.reduce(scores)

        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in log_scores:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_states] = np.arange(len(terminal_states))

    def occurrences(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every piece in ``data`` that is at most ``max_lengths[start]`` bytes."""
        matches = [(np.empty(0, np.int64),) * 3]
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            states = self._steps.get_indexer(states * 256 + data[starts + length]) + 1
            length += 1
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[matched], np.full(len(matched), length), piece_ids[matched])
            )
            active = np.flatnonzero((states > 0) & (max_lengths[starts] > length))
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def read_vocabulary(model_path: str) -> PieceVocabulary:
    """Load the pieces and scores from a SentencePiece model file.

    Unigram scores are log-probabilities and are used as is. BPE scores are integer merge ranks and are converted
    to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_token_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
    pieces = (
        model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        for i in ids
    )
    return PieceVocabulary(dict(zip(pieces, scores, strict=True)))


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        data, sizes = utf8_bytes(
            pc.if_else(
                pc.equal(words, ""), "\n", pc.binary_replace_slice(words, 0, 0, " ")
            )
        )
        word_indices = np.repeat(np.arange(len(sizes)), sizes)
        byte_offsets = indices_within_runs(sizes)
        remaining_bytes = sizes[word_indices] - byte_offsets
        starts, self.lengths, self.pieces = vocabulary.occurrences(
            data, remaining_bytes
        )

        self.n_nodes = len(data) + len(sizes)
        self.last_nodes = np.cumsum(sizes + 1) - 1
        self.words = word_indices[starts]
        self.tails = starts + self.words
        self.heads = self.tails + self.lengths
        self.from_start = byte_offsets[starts] + self.lengths
        self.from_end = remaining_bytes[starts]

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the marginal log-probability over all segmentations, by model (a row of ``log_weights``) and word."""
        return self._sweep(self.tails, self.heads, self.from_start, log_weights)[
            :, self.last_nodes
        ]

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability under one model, using the forward-backward algorithm."""
        (forward,) = self._sweep(
            self.tails, self.heads, self.from_start, log_weights[None]
        )
        (backward,) = self._sweep(
            self.heads, self.tails, self.from_end, log_weights[None]
        )
        edge_log_probs = (
            forward[self.tails] + log_weights[self.pieces] + backward[self.heads]
        )
        return np.exp(edge_log_probs - forward[self.last_nodes][self.words])

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward recursion in log space, advancing all words together by one byte per step."""
        order = np.argsort(
            (depths * self.n_nodes + targets) * (self.lengths.max(initial=0) + 1)
            + self.lengths
        )
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        first_edges = np.flatnonzero(np.diff(targets, prepend=-1))
        nodes = targets[first_edges]
        depth_boundaries = np.flatnonzero(
            np.diff(depths[order[first_edges]], prepend=0, append=0)
        )
        first_edges = np.append(first_edges, len(targets))

        node_log_probs = np.zeros((len(log_weights), self.n_nodes))
        for start, stop in pairwise(depth_boundaries.tolist()):
            edges = slice(first_edges[start], first_edges[stop])
            path_log_probs = node_log_probs.take(
                sources[edges], axis=1
            ) + log_weights.take(pieces[edges], axis=1)
            node_log_probs[:, nodes[start:stop]] = np.logaddexp.reduceat(
                path_log_probs, first_edges[start:stop] - edges.start, axis=1
            )
        return node_log_probs


def word_log_probabilities(
    vocabulary: PieceVocabulary, log_weights: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return each word's marginal log-probability under each model, working in chunks to bound the lattice size."""
    ranges = chunk_ranges(words, MAX_LATTICE_CELLS // len(log_weights))
    return np.hstack(
        [Lattice(vocabulary, words[rows]).log_marginals(log_weights) for rows in ranges]
    )


def fit_piece_weights(
    word_counts: DataFrame,
    labels: Sequence[str],
    vocabulary: PieceVocabulary,
    iterations: int,
) -> np.ndarray:
    """Estimate log-probabilities by label and piece from ``(label, word, n)`` rows, by expectation maximisation.

    Each iteration makes one pass over the distinct words and collects at most one count per label and piece to the
    driver. The vocabulary's scores provide the initial weights and a weak prior that prevents zero probabilities.
    """
    log_weights = np.tile(vocabulary.log_prior, (len(labels), 1))
    for _ in range(iterations if labels else 0):
        counts = _expected_counts(word_counts, labels, vocabulary, log_weights)
        counts += PRIOR_PIECES * np.exp(vocabulary.log_prior)
        log_weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    return log_weights


def _expected_counts(
    word_counts: DataFrame,
    labels: Sequence[str],
    vocabulary: PieceVocabulary,
    log_weights: np.ndarray,
) -> np.ndarray:
    def count_pieces(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled_counts = np.zeros(log_weights.shape)
        for chunk in chunks:
            for label in chunk["label"].unique().to_pylist():
                label_index = labels.index(label)
                words = chunk.filter(pc.equal(chunk["label"], label))
                lattice = Lattice(vocabulary, words["word"])
                edge_counts = (
                    lattice.edge_posteriors(log_weights[label_index])
                    * words["n"].to_numpy()[lattice.words]
                )
                np.add.at(
                    scaled_counts[label_index],
                    lattice.pieces,
                    np.rint(edge_counts / COUNT_UNIT),
                )
        cells = np.flatnonzero(scaled_counts)
        yield pa.record_batch(
            {"cell": cells, "units": scaled_counts.flat[cells].astype(np.int64)}
        )

    partial_counts = map_chunks(
        word_counts,
        "word",
        count_pieces,
        "cell long, units long",
        4 * MAX_LATTICE_CELLS,
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("units").alias("units")).toArrow()
    counts = np.zeros(log_weights.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["units"].to_numpy() * COUNT_UNIT
    return counts
