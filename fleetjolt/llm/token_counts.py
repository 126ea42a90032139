"""Token counting with a unigram model (Kudo, 2018), using a trie to share dynamic programming results.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its distinct
pre-tokens into a trie level by level, computes each node's forward score once on creation, and reads the token
counts from the terminal nodes. No shuffle is required.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from fleetjolt.llm.batches import map_texts, split_text_batches, values

TRIE_TEXT_BYTES = 12 * 2**20
"""Bytes of text processed per trie. Bounds memory usage without affecting results."""

MAX_TRIE_DEPTH = 256
"""Longer pre-tokens gain little from prefix sharing and are scored individually."""

_PRE_TOKEN = re.compile(r" *[^ \n]+| +|\n")
_UNKNOWN_PENALTY = 10.0
_COST_UNIT = 2**-20
_CODE_POINT_BITS = 21

# A forward score packs the fixed-point cost (high bits) and token count (low bits) into one integer. Adding scores
# adds both fields, and the minimum is the most likely segmentation, with ties broken by fewest tokens.
_COUNT_BITS = 12


@dataclass(frozen=True)
class UnigramModel:
    """A unigram vocabulary mapping each piece, written with plain spaces, to its natural log probability.

    An out-of-vocabulary character counts as one token per UTF-8 byte with ``byte_fallback``, and as one otherwise.
    """

    log_probabilities: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        Unigram models include probabilities. BPE models only rank their pieces, so probabilities are derived from
        the ranks using Zipf's law, and the token counts only approximate those of the original tokenizer.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in piece_ids]
        if all(score.is_integer() for score in scores):
            normalizer = sum(1 / (piece_id + 1) for piece_id in piece_ids)
            scores = [-math.log((piece_id + 1) * normalizer) for piece_id in piece_ids]
        pieces = (
            model.id_to_piece(piece_id).replace("▁", " ") for piece_id in piece_ids
        )
        return cls(dict(zip(pieces, scores, strict=True)), any(map(model.is_byte, ids)))

    def count(self, text: Column | str = "text") -> Column:
        """Return a struct of ``n_pre_tokens``, ``n_tokens`` and ``log_probability``, all zero for null or empty text.

        A space is prepended to the text. A pre-token is a newline or a word with its leading spaces. Ties between
        equally likely segmentations are broken by fewest tokens.
        """
        segmenter = Segmenter(self)

        def count_batch(texts: pa.Array) -> Iterator[tuple[int, int, float]]:
            for block in split_text_batches(
                [pa.record_batch({"text": texts})], TRIE_TEXT_BYTES
            ):
                pre_token_ids: dict[str, int] = defaultdict(count().__next__)
                encoded_texts = [
                    np.fromiter(
                        map(pre_token_ids.__getitem__, _pre_tokenise(content)), np.int32
                    )
                    for content in values(block["text"])
                ]
                costs, token_counts = segmenter.terminals(list(pre_token_ids))
                for ids in encoded_texts:
                    yield len(ids), token_counts[ids].sum(), -costs[
                        ids
                    ].sum() * _COST_UNIT

        return map_texts(
            text,
            count_batch,
            "struct<n_pre_tokens: bigint, n_tokens: bigint, log_probability: double>",
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id`` and the fields of ``UnigramModel.count`` for each document."""
    return docs.select("doc_id", model.count().alias("counted")).select(
        "doc_id", "counted.*"
    )


def _pre_tokenise(text: bytes) -> list[str]:
    return _PRE_TOKEN.findall(f" {text.decode(errors='replace')}") if text else []


class Segmenter:
    """A state machine that matches a model's pieces backwards from the end of a prefix.

    Each suffix of a piece is a state, and consuming the preceding character transitions to a longer suffix.
    A negative cost marks a suffix that is not a complete piece.
    """

    def __init__(self, model: UnigramModel) -> None:
        pieces = model.log_probabilities
        self.endings = {
            piece[start:]: -1
            for piece in ("", *pieces)
            for start in range(len(piece) + 1)
        }
        self.endings.update(
            (piece, round(-score / _COST_UNIT)) for piece, score in pieces.items()
        )
        self.unknown = round(
            (_UNKNOWN_PENALTY - min(pieces.values(), default=0)) / _COST_UNIT
        )
        # Code point thresholds at which an unknown character needs one more token.
        self.longer_from = np.array(
            [0, 0x80, 0x800, 0x10000] if model.byte_fallback else [0]
        )

        states = {suffix: state for state, suffix in enumerate(self.endings)}
        edges = [
            (states[text[1:]] << _CODE_POINT_BITS | ord(text[0]), state)
            for text, state in states.items()
            if text
        ]
        self.moves, self.targets = map(
            np.array, zip(*sorted(edges), (np.iinfo(np.int64).max, 0), strict=True)
        )
        self.costs = np.array(list(self.endings.values()))

    def terminals(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cost and token count of each pre-token's best segmentation."""
        forward, terminal_nodes = self.trie(
            [word if len(word) <= MAX_TRIE_DEPTH else "" for word in pre_tokens]
        )
        costs, token_counts = np.divmod(forward[terminal_nodes], 1 << _COUNT_BITS)
        for skipped_idx in np.flatnonzero(terminal_nodes == 0):
            costs[skipped_idx], token_counts[skipped_idx] = self._alone(
                pre_tokens[skipped_idx]
            )
        return costs, token_counts

    def trie(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Build a trie and return each node's forward score and each pre-token's terminal node."""
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.int32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64)
        starts = np.cumsum(lengths) - lengths
        parents, symbols = np.zeros((2, len(code_points) + 1), np.int32)
        forward = np.zeros(len(parents), np.int64)
        current_nodes = np.zeros(len(lengths), np.int64)
        num_nodes, active = 1, np.arange(len(lengths))
        for depth in range(lengths.max(initial=0)):
            active = active[lengths[active] > depth]
            edge_keys = (
                current_nodes[active] << _CODE_POINT_BITS
                | code_points[starts[active] + depth]
            )
            edges, child_idx = np.unique(edge_keys, return_inverse=True)
            nodes = np.arange(num_nodes, num_nodes + len(edges))
            parents[nodes], symbols[nodes] = np.divmod(edges, 1 << _CODE_POINT_BITS)
            forward[nodes] = self._forward_scores(nodes, parents, symbols, forward)
            current_nodes[active], num_nodes = nodes[child_idx], num_nodes + len(edges)
        return forward[:num_nodes], current_nodes

    def _forward_scores(
        self,
        nodes: np.ndarray,
        parents: np.ndarray,
        symbols: np.ndarray,
        forward: np.ndarray,
    ) -> np.ndarray:
        """Score each node of one trie level by minimizing an ancestor's score plus the connecting piece's score."""
        unknown_tokens = np.searchsorted(self.longer_from, symbols[nodes], side="right")
        best = forward[parents[nodes]] + unknown_tokens * (
            self.unknown << _COUNT_BITS | 1
        )
        active = np.arange(len(nodes))
        states = np.zeros(len(nodes), np.int64)
        while len(active):
            edge_keys = states << _CODE_POINT_BITS | symbols[nodes]
            edge_idx = np.searchsorted(self.moves, edge_keys)
            matched = np.flatnonzero((self.moves[edge_idx] == edge_keys) & (nodes > 0))
            active = active[matched]
            states = self.targets[edge_idx[matched]]
            nodes = parents[nodes[matched]]
            final = np.flatnonzero(self.costs[states] >= 0)
            np.minimum.at(
                best,
                active[final],
                forward[nodes[final]] + (self.costs[states[final]] << _COUNT_BITS | 1),
            )
        return best

    def _alone(self, pre_token: str) -> tuple[int, int]:
        forward = [(0, 0)]
        unknown_tokens = np.searchsorted(
            self.longer_from, list(map(ord, pre_token)), side="right"
        ).tolist()
        for end, fallback_count in enumerate(unknown_tokens, 1):
            best = (
                forward[-1][0] + fallback_count * self.unknown,
                forward[-1][1] + fallback_count,
            )
            for start in reversed(range(end)):
                if (cost := self.endings.get(pre_token[start:end])) is None:
                    break
                if cost >= 0:
                    best = min(best, (forward[start][0] + cost, forward[start][1] + 1))
            forward.append(best)
        return forward[-1]
