"""Token counts of whole texts under a unigram vocabulary, without tokenizing every word again.

The tokens of a word are the pieces of its best-scoring segmentation. The best
score of every prefix follows from those of its shorter prefixes, so words that
begin alike share this work: the distinct new words of a batch form a trie, taken depth
first (which is their sorted order), and each node's score and piece count are
computed once. The counts at the ends of words are remembered by the worker, and
a document's count is the sum over its words.
"""

from __future__ import annotations

import math
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crashscope.llm.texts import as_bytes

WORD_START = "▁"
#: Words whose counts a Python worker remembers, about 150 MB; above it starts afresh.
KNOWN_WORDS = 1_000_000
_UNKNOWN_BYTE = -20.0


class UnigramCounter:
    """Piece counts of words for a vocabulary of pieces with log-probabilities.

    A character that no piece covers counts as one piece per UTF-8 byte.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.tails = {piece[i:] for piece in scores for i in range(1, len(piece))}
        self.known: dict[bytes, int] = {}

    def count(self, data: bytes) -> int:
        words = data.split()
        if new := set(words).difference(self.known):
            if len(self.known) + len(new) > KNOWN_WORDS:
                self.known, new = {}, set(words)
            self._learn(new)
        return sum(map(self.known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        last, best, counts = WORD_START, [0.0], [0]
        self._extend(last, best, counts)
        for text, word in sorted((WORD_START + w.decode("utf-8", "replace"), w) for w in words):
            shared = _shared_prefix(last, text)
            del best[shared + 1 :], counts[shared + 1 :]
            self._extend(text, best, counts)
            self.known[word] = counts[-1]
            last = text

    def _extend(self, text: str, best: list[float], counts: list[int]) -> None:
        """Add the best score and piece count of each prefix of text that best and counts don't reach yet."""
        scores, tails = self.scores, self.tails
        for end in range(len(best), len(text) + 1):
            size = len(text[end - 1].encode("utf-8", "replace"))
            top, pieces = best[end - 1] + size * _UNKNOWN_BYTE, counts[end - 1] + size
            start = end - 1
            while start >= 0:
                piece = text[start:end]
                score = scores.get(piece)
                if score is not None and best[start] + score > top:
                    top, pieces = best[start] + score, counts[start] + 1
                if piece not in tails:
                    break
                start -= 1
            best.append(top)
            counts.append(pieces)


def _shared_prefix(a: str, b: str) -> int:
    n = min(len(a), len(b))
    for i in range(n):
        if a[i] != b[i]:
            return i
    return n


@cache
def unigram_counter(model_path: str) -> UnigramCounter:
    """A counter for the pieces of a SentencePiece model, one per Python worker.

    A model that stores merge ranks instead of probabilities gets them by Zipf's
    law: the r-th piece has a probability in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    norm = math.log(math.log(len(ids) + 1) + 0.5772)
    return UnigramCounter({model.id_to_piece(i): -math.log(r) - norm for r, i in enumerate(ids, 1)})


def token_count(text: str, model_path: str) -> Column:
    """The number of tokens of a text (long): zero for null, empty and blank texts."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = unigram_counter(model_path)
        return pa.array([counter.count(x.as_py() or b"") for x in texts], pa.int64())

    return counts(as_bytes(text))
