"""Count a unigram tokenizer's tokens without materializing them, using dynamic programming on a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts a chunk's distinct
pre-tokens into a trie, computes the forward (Viterbi) score once per node, and records the token count at the
nodes where a pre-token ends. A document's count is the sum of those terminal counts. No shuffle is required.

Text is split into pre-tokens between any two bytes that are never adjacent in a piece, which for typical vocabularies
means at words and punctuation. No piece can span such a split, so the counts match segmenting the whole text.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purchase_cadence.llm.arrays import bounds, from_binary_array, row_sums
from purchase_cadence.llm.corpus import Columns, map_text_chunks, select_texts
from purchase_cadence.llm.tokenizing import ENCODING_CHUNK_BYTES, split_into_segments

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Subtracted from the rarest piece's score to give the byte-fallback score.
FALLBACK_PENALTY = 10.0
NO_STATE, ROOT_STATE = 0, 1
# Break-even point: one vectorized step costs as much as advancing this many paths in plain Python.
SMALL_PATH_COUNT = 48


@dataclass(frozen=True)
class UnigramVocabulary:
    """Scored pieces stored as a byte-level automaton. Every byte is also a piece, so any text can be segmented.

    Attributes:
        edges: transitions encoded as `256 * state + byte`, in ascending order. Edge `i` leads to state `i + 2`.
        scores: the log-probability of the piece that ends in each state, or negative infinity if there is none.
        joins: mask indexed by `256 * a + b`, true if byte `b` follows byte `a` in any piece.
    """

    edges: np.ndarray
    scores: np.ndarray
    joins: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[str, float]) -> Self:
        """Build a vocabulary from pieces and their natural log-probabilities. `SPACE_MARK` represents a space."""
        fallback_score = min(log_probabilities.values(), default=0.0) - FALLBACK_PENALTY
        piece_scores = {bytes([byte]): fallback_score for byte in range(256)}
        piece_scores |= {
            piece.replace(SPACE_MARK, " ").encode(): score
            for piece, score in log_probabilities.items()
        }
        prefixes = {
            piece[:size] for piece in piece_scores for size in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(sorted(prefixes), key=len), ROOT_STATE
            )
        }
        edges = np.array(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix]
        )
        joins = np.zeros(256 * 256, bool)
        joins[
            [256 * prefix[-2] + prefix[-1] for prefix in states if len(prefix) > 1]
        ] = True
        return cls(
            edges,
            np.array(
                [-np.inf, *(piece_scores.get(prefix, -np.inf) for prefix in states)]
            ),
            joins,
        )

    @classmethod
    def from_sentencepiece(cls, model_path: str, *, ranked: bool = False) -> Self:
        """Load a vocabulary from a SentencePiece model. Its normalization rules are not applied.

        BPE models score pieces by rank rather than probability; set `ranked` to assign probabilities by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_ids.sort(key=model.get_score, reverse=True)
        zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = (
            np.log(zipf_weights / zipf_weights.sum()).tolist()
            if ranked
            else map(model.get_score, piece_ids)
        )
        return cls.from_scores(dict(zip(map(model.id_to_piece, piece_ids), scores)))

    def may_cut(self, content: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points: bytes that never follow the preceding byte within a piece."""
        split_mask = np.ones(len(content), bool)
        split_mask[1:] = ~self.joins.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        return split_mask

    def advance(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        """Return each row's next states after consuming that row's input byte."""
        rows, columns = np.nonzero(states)
        edge_keys = 256 * states[rows, columns].astype(np.int64) + input_bytes[rows]
        edge_indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        next_states = np.zeros_like(states)
        next_states[rows, columns] = np.where(
            self.edges[edge_indices] == edge_keys,
            edge_indices + ROOT_STATE + 1,
            NO_STATE,
        )
        return next_states

    def finish_path(
        self, candidates: list[tuple[int, float, int]], content: bytes
    ) -> tuple[int, float]:
        """Continue the Viterbi pass over `content` and return the final token count and score.

        `candidates` holds the `(state, score, count)` of each partially matched piece, shortest first.
        """
        transitions, piece_scores = self._as_plain_tables
        for byte in content:
            best_score = -np.inf
            best_count = 0
            next_candidates = []
            for state, score, count in candidates:
                if state := transitions.get(state << 8 | byte):
                    next_candidates.append((state, score, count))
                    if score + piece_scores[state] > best_score:
                        best_score = score + piece_scores[state]
                        best_count = count + 1
            candidates = [(ROOT_STATE, best_score, best_count), *next_candidates]
        _, score, count = candidates[0]
        return count, score

    @cached_property
    def _as_plain_tables(self) -> tuple[dict[int, int], list[float]]:
        return {
            edge: state
            for state, edge in enumerate(self.edges.tolist(), ROOT_STATE + 1)
        }, self.scores.tolist()


def count_tokens(
    docs_df: DataFrame,
    vocabulary: UnigramVocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_pretokens`, and the `n_tokens` and `log_probability` of its best segmentation.

    As in SentencePiece, a space is prepended to the text and out-of-vocabulary characters fall back to bytes.
    Ties are broken in favor of the shorter last piece. Null or empty text has no tokens. Very long text, even a single
    word, is segmented in full in linear time. Duplicate rows and rows with a null id are preserved, empty input gives
    empty output, and other columns are ignored.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        pretokens, pretokens_per_text = split_into_segments(
            chunk["text"], broadcast_vocab.value.may_cut
        )
        counts, scores = score_pretokens(pretokens.dictionary, broadcast_vocab.value)
        codes = pretokens.indices.to_numpy()
        return {
            "doc_id": chunk["doc_id"],
            "n_pretokens": pretokens_per_text,
            "n_tokens": row_sums(counts[codes], pretokens_per_text),
            "log_probability": row_sums(scores[codes], pretokens_per_text),
        }

    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(SPACE_MARK), F.lit(" "))
    )
    texts_df = select_texts(docs_df, id_col, text_col).withColumn(
        "text", F.when(F.col("text") != "", prefixed_text).otherwise("")
    )
    schema = "doc_id long, n_pretokens long, n_tokens long, log_probability double"
    return map_text_chunks(texts_df, count_chunk_tokens, schema, ENCODING_CHUNK_BYTES)


def score_pretokens(
    pretokens: pa.Array,
    vocabulary: UnigramVocabulary,
    max_scalar_paths: int = SMALL_PATH_COUNT,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each pre-token, building and scoring their trie one level at a time.

    `states`, `scores` and `counts` have one row per node at the current depth. Column `k` describes the candidate
    piece starting `k` bytes earlier: its automaton state, and the forward score and token count before it.
    Once at most `max_scalar_paths` paths remain, each is finished individually in plain Python.
    """
    content, lengths = from_binary_array(pretokens)
    offsets = bounds(lengths)
    final_counts = np.zeros(len(lengths), np.int64)
    final_scores = np.zeros(len(lengths))
    states = np.full((1, 1), ROOT_STATE, np.int32)
    scores = np.zeros((1, 1))
    counts = np.zeros((1, 1), np.int32)
    active_paths = np.flatnonzero(lengths)
    nodes = np.zeros(len(active_paths), np.int64)
    depth = 0
    while len(active_paths) > max_scalar_paths:
        children, nodes = np.unique(
            nodes << 8 | content[offsets[active_paths] + depth], return_inverse=True
        )
        parents = children >> 8
        states = vocabulary.advance(states[parents], children & 255)
        max_match_len = np.flatnonzero(states.any(axis=0))[-1] + 1
        states = states[:, :max_match_len]
        scores = scores[parents, :max_match_len]
        counts = counts[parents, :max_match_len]

        candidate_scores = scores + vocabulary.scores[states]
        best = np.arange(len(children)), candidate_scores.argmax(axis=1)
        states = np.column_stack([np.full(len(children), ROOT_STATE, np.int32), states])
        scores = np.column_stack([candidate_scores[best], scores])
        counts = np.column_stack([counts[best] + 1, counts])

        depth += 1
        is_terminal = lengths[active_paths] == depth
        final_counts[active_paths[is_terminal]] = counts[nodes[is_terminal], 0]
        final_scores[active_paths[is_terminal]] = scores[nodes[is_terminal], 0]
        active_paths = active_paths[~is_terminal]
        nodes = nodes[~is_terminal]

    for path, node in zip(active_paths, nodes):
        candidates = list(
            zip(states[node].tolist(), scores[node].tolist(), counts[node].tolist())
        )
        suffix = content[offsets[path] + depth : offsets[path + 1]].tobytes()
        final_counts[path], final_scores[path] = vocabulary.finish_path(
            candidates, suffix
        )
    return final_counts, final_scores
