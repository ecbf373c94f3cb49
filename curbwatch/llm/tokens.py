"""Tokenize documents, encoding each distinct word once and reusing its token ids."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbwatch.llm.texts import (
    TextBatch,
    to_binary_array,
    counts_to_offsets,
    build_byte_class_table,
)

# Bytes of text dictionary-encoded together, and the number of words per tokenizer call.
_DICTIONARY_BYTES = 20 << 20
_WORDS_PER_CALL = 256
# The cache of words and token ids stops growing at this size; common words are cached early.
_MAX_CACHE_BYTES = 64 << 20
# Words are joined with this separator for tokenization, and the output is split on its token id.
_WORD_SEPARATOR = " 7"

_OTHER, _GAP, _SIGN, _STOP, _LETTER = range(5)
# Texts used to check that per-word and full-text tokenization produce the same ids.
_PROBE_TEXTS = (
    "It's one of the  best, isn't it.\n\nYes,\tsee e.g. 17 7 , . ... 3.14\r\n  end ",
    " naïve é ́a   b　 c ΣΟΣ. 世界\n\n\n'd x.'s",
    "def f(x):\n    return x.y,z.\n\n    pass",
)


def _classify_byte(byte: int) -> int:
    if chr(byte) in " \n":
        return _GAP
    if not 0x20 < byte < 0x7F:
        return _OTHER
    return _LETTER if chr(byte).isalpha() else _STOP if chr(byte) in ".," else _SIGN


_BYTE_CLASSES = build_byte_class_table(_classify_byte)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in ``tokenizers`` JSON format and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> Vocabulary:
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def narrowest_type(self) -> str:
        """Return the smallest little-endian dtype, uint16 or uint32, that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 1 << 16 else "<u4"


@dataclass(frozen=True)
class TokenizedBatch:
    """Concatenated token ids. Document ``doc_ids[i]`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, memory: dict
) -> Iterator[TokenizedBatch]:
    """Tokenize each row's ``text``, append the end id, and yield bounded chunks in input order.

    Calls that share a ``memory`` dict share a cache of tokenized words. The value of a broadcast
    empty dict works well, because each Python worker keeps its own copy across tasks.
    """
    for batch in batches:
        if vocabulary.definition not in memory:
            memory[vocabulary.definition] = _Encoder(vocabulary)
        row_offset = 0
        for ids, bounds in memory[vocabulary.definition].encode(
            TextBatch.of(batch["text"])
        ):
            terminated_ids = np.insert(ids, bounds[1:], vocabulary.end_id)
            doc_ids = batch["doc_id"].slice(row_offset, len(bounds) - 1)
            yield TokenizedBatch(
                doc_ids, terminated_ids, bounds + np.arange(len(bounds))
            )
            row_offset += len(doc_ids)
    # Release unused memory, since this worker may stay idle for a long time while others are busy.
    pa.default_memory_pool().release_unused()


class _Encoder:
    """Tokenizes per word if probing shows that no token spans words, otherwise per full text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider = self._ids_of([_WORD_SEPARATOR]).flatten().to_numpy()
        self._known_words, self._known_ids = pa.array([], pa.string()), self._ids_of([])
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes = TextBatch.of(
            pa.array(
                [
                    *_PROBE_TEXTS,
                    *(f"a\n\n{token} b {token}.c" for token in added_tokens),
                ]
            )
        )
        (per_word_result,), (full_text_result,) = self._by_word(probes), self._whole(
            probes
        )
        self._splits_at_words = all(
            map(np.array_equal, per_word_result, full_text_result)
        )

    def encode(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in texts.chunks(_DICTIONARY_BYTES):
            yield from (
                self._by_word(chunk) if self._splits_at_words else self._whole(chunk)
            )

    def _whole(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in texts.chunks():
            strings = to_binary_array(chunk.data, chunk.bounds).cast(pa.string())
            ids = self._ids_of(strings.to_pylist())
            yield ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _by_word(self, texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words, bounds_by_chunk = zip(*map(_split_into_words, texts.chunks()))
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = self._ids_of_words(encoded.dictionary.cast(pa.string()))
        word_offset = 0
        for bounds in bounds_by_chunk:
            ids = ids_by_word.take(encoded.indices.slice(word_offset, bounds[-1]))
            yield ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds]
            word_offset += bounds[-1]

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, calling the tokenizer only for cache misses."""
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._ids_of_new_words(new_words)])
        if ids.nbytes + self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)

    def _ids_of_new_words(self, words: pa.Array) -> pa.ListArray:
        is_joinable = pc.match_substring_regex(
            words, f"^[ \\n.,][^{_WORD_SEPARATOR.strip()}]*$"
        )
        is_joinable = is_joinable.to_numpy(zero_copy_only=False) & (
            len(self._divider) == 1
        )
        joinable_indices = np.flatnonzero(is_joinable)
        standalone_indices = np.flatnonzero(~is_joinable)
        parts = [self._ids_of([])]
        for indices, encode in (
            (joinable_indices, self._ids_in_one_call),
            (standalone_indices, self._ids_of),
        ):
            selected_words = words.take(indices)
            for start in range(0, len(selected_words), _WORDS_PER_CALL):
                batch = selected_words.slice(start, _WORDS_PER_CALL).to_numpy(
                    zero_copy_only=False
                )
                parts.append(encode(batch.tolist()))
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([joinable_indices, standalone_indices]))
        )

    def _ids_in_one_call(self, words: list[str]) -> pa.ListArray:
        ids = self._ids_of([_WORD_SEPARATOR.join([*words, ""])]).flatten().to_numpy()
        is_separator = ids == self._divider
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        if len(counts) != len(words):
            return self._ids_of(words)
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts).astype(np.int32), ids[~is_separator]
        )

    def _ids_of(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _split_into_words(texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without dropping bytes, returning the words and per-text offsets.

    Splits occur before a space or newline that follows a visible ASCII character or precedes an
    ASCII letter, and between an ASCII letter and a following period or comma.
    """
    byte_classes = texts.translated(_BYTE_CLASSES)
    prev_class = byte_classes[:-2]
    curr_class = byte_classes[1:-1]
    next_class = byte_classes[2:]
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-2] = (curr_class == _GAP) & (
        (prev_class > _GAP) | (next_class == _LETTER)
    )
    is_boundary[1:-2] |= (curr_class == _STOP) & (prev_class == _LETTER)
    # Do not split before a text's last byte, because its lookahead belongs to the next text.
    is_boundary[texts.bounds - 1] = False
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(texts.data, boundaries), np.searchsorted(
        boundaries, texts.bounds
    )
