"""Token sequences without padding: each document is cut into pieces whose lengths are powers of two.

The lengths are those of the binary digits of a document's token count, longest first,
with as many pieces of the full sequence length as fit. Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding;
training draws its batches from one length at a time (column ``length``).
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from crashscope.llm.texts import as_bytes

ID_BYTES = 4
#: Words whose ids a Python worker remembers, about 60 MB; above it keeps those just seen.
KNOWN_WORDS = 250_000
#: Texts whose new words are encoded in one call.
TEXTS_AT_ONCE = 1000


_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of ASCII or Latin-1 letters, with or without ASCII punctuation behind it.
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]+)([!-&(-/:-;=-@\[-`{{-~]*)")
_WORDS_PER_CALL = 1000


class WordCoder:
    """Token ids of whole texts, encoding each different word once.

    Right for tokenizers that lower-case texts, drop white space, and never join
    words across it or letters with punctuation: the ids of a text are then the
    ids of its words in order, and those of a word are the ids of its letters
    and of the marks behind them.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # For words that are lower-case letters already, cutting at spaces is all the preparation needed.
        at_spaces = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.preparation = {False: (self.tokenizer.normalizer, self.tokenizer.pre_tokenizer), True: (None, at_spaces)}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.cores: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        words = [t.split() for t in texts]
        distinct = set().union(*words)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {w: self.known[w] for w in distinct.difference(new)}
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: set[bytes]) -> None:
        plain, others = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            match = _PLAIN_WORD.fullmatch(text)
            if match:
                plain.append((word, match[1].lower(), match[2]))
            else:
                others.append((word, text))
        new = list({core for _, core, _ in plain}.difference(self.cores))
        if len(self.cores) + len(new) > KNOWN_WORDS:
            self.cores = {}
            new = list({core for _, core, _ in plain})
        for i in range(0, len(new), _WORDS_PER_CALL):
            some = new[i : i + _WORDS_PER_CALL]
            self.cores.update(zip(some, self._encode_letters(some)))
        marks = list({behind for _, _, behind in plain})
        ends = {text: ids.tobytes() for text, ids in zip(marks, self._ids(marks, letters=False))}
        self.known.update([(word, self.cores[core] + ends[behind]) for word, core, behind in plain])
        coded = self._ids([text for _, text in others], letters=False)
        self.known.update((word, ids.tobytes()) for (word, _), ids in zip(others, coded))

    def _ids(self, texts: list[str], letters: bool) -> list[np.ndarray]:
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = self.preparation[letters]
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode words as one text and cut its ids behind the ids that end a word."""
        (ids,) = self._ids([" ".join(words)], letters=True)
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


@cache
def word_coder(path: str) -> WordCoder:
    """One coder per Python worker, kept from task to task."""
    return WordCoder(path)


def token_ids(text: str, tokenizer_path: str) -> Column:
    """The token ids of a text as binary, 4 little-endian bytes each; none for a null text."""

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        coder = word_coder(tokenizer_path)
        parts = (texts[i : i + TEXTS_AT_ONCE].to_pylist() for i in range(0, len(texts), TEXTS_AT_ONCE))
        found = [pa.array(coder.encode([x or b"" for x in part]), pa.binary()) for part in parts]
        # The worker lives on after this task; what the batch needed goes back to the system.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(found) if found else pa.array([], pa.binary())

    return ids(as_bytes(text))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096, text: str = "text") -> DataFrame:
    """One row per sequence: the document's other columns and the struct ``piece``.

    Its fields: ids (binary, 4 little-endian bytes each), start (ids of the
    document before it), length, doc_tokens and sequence_id. Each document ends with
    end_id, so a null or empty text still gives one sequence, of length 1.
    max_length must be a power of two.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    end = F.lit(bytearray(end_id.to_bytes(ID_BYTES, "little")))
    coded = docs.withColumn(text, F.concat(token_ids(text, tokenizer_path), end))
    n = (F.octet_length(text) / ID_BYTES).cast("long")
    full = F.transform(
        F.sequence(F.lit(1).cast("long"), F.floor(n / max_length)),
        lambda i: F.struct(((i - 1) * max_length).alias("start"), F.lit(max_length).cast("long").alias("length")),
    )
    rest = [
        F.when(
            F.shiftright(n, b) % 2 == 1,
            F.struct(F.shiftleft(F.shiftright(n, b + 1), b + 1).alias("start"), F.lit(1 << b).cast("long").alias("length")),
        )
        for b in reversed(range(max_length.bit_length() - 1))
    ]
    none = F.array().cast("array<struct<start:bigint,length:bigint>>")
    cuts = F.concat(F.when(n >= max_length, full).otherwise(none), F.array_compact(F.array(*rest)))
    pieces = coded.withColumn("piece", F.explode(cuts))
    start, length = F.col("piece.start"), F.col("piece.length")
    ids = F.substring(F.col(text), (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
    return pieces.withColumn(
        "piece",
        F.struct(ids.alias("ids"), start, length, n.alias("doc_tokens"), F.monotonically_increasing_id().alias("sequence_id")),
    ).drop(text)
