"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from courtline.llm.arrays import ByteStringArray, sizes_to_offsets

_BATCH_BYTES = 4 << 20
_REMEMBERED_BYTES = 40 << 20
_LIBRARY_CALL_BYTES = 4 << 10
# Covers the boundaries between words, punctuation and whitespace. If a tokenizer encodes this text identically
# in chunks and as a whole, every split point of that kind is assumed to be a token boundary.
_PROBE = "It's one of the  things,\n in New York.\nSo\n\n(a.m.) \t 12 345 - e-mail: 'll été 中 文 e ́ \xa0 a_b  "
# UTF-8 leading bytes of characters that cannot be whitespace.
_OPENS_WORD = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0x100])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id, serialized to the executors with each task.

    As in ``tokenizers``, a special token that appears literally in a text is encoded as its special id. With
    ``plain_specials`` it is encoded as ordinary text, so a document cannot inject a document boundary.
    """

    definition: str
    end_id: int
    plain_specials: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        plain_specials: bool = False,
    ) -> Encoding:
        """Read the tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR`` if that is set."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.read_text(encoding="utf-8"), end_id, plain_specials)

    def largest_id(self) -> int:
        """Return the largest token id that an encoded document can contain."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode texts in size-limited batches, yielding (first row index, token ids, token count per text).

        The end id is the only special token added.
        """
        encoder = _load_encoder(self.definition, self.plain_specials)
        for first_row, batch in ByteStringArray.of(texts).batches(_BATCH_BYTES):
            ids, end_offsets = encoder.encode(batch)
            yield first_row, np.insert(ids, end_offsets, self.end_id), np.diff(
                end_offsets, prepend=0
            ) + 1
        # The worker is reused by later stages, and its allocators would otherwise retain the freed memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


@lru_cache(maxsize=1)
def _load_encoder(definition: str, plain_specials: bool) -> _ChunkEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = plain_specials
    return _ChunkEncoder(tokenizer)


def _find_blanks_before_words(
    data: np.ndarray, whitespace_char: str, is_start: np.ndarray
) -> np.ndarray:
    """Return the positions where ``whitespace_char`` directly precedes a word in the same text."""
    positions = np.flatnonzero(data[:-1] == ord(whitespace_char))
    return positions[_OPENS_WORD[data[positions + 1]] & ~is_start[positions + 1]]


def _space_split_points(data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return _find_blanks_before_words(data, " ", is_start)


def _line_break_split_points(data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    positions = _find_blanks_before_words(data, "\n", is_start)
    return np.append(positions, positions + 1)


def _punctuation_split_points(data: np.ndarray, _is_start: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero((data >= ord("!")) & (data <= ord("/")))
    return positions[_IS_LETTER[data[positions - 1]]]


class _ChunkEncoder:
    """Splits texts into word-level chunks at known token boundaries and tokenizes each distinct chunk once.

    ``tokenizers`` spends most of its time normalizing and splitting, even for words it has already seen. A few
    hundred thousand words make up most of any corpus, so their token ids are cached, up to a fixed size limit.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added_patterns = (
            re.escape(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._added_token = re.compile(
            b"|".join(added_patterns) or b"(?!)", re.IGNORECASE
        )
        self._tokenizer, self._cutters = tokenizer, []
        self._chunks = self._ids = pa.array([], pa.binary())
        expected_ids = tokenizer.encode(_PROBE, add_special_tokens=False).ids
        for splitter in (
            _space_split_points,
            _line_break_split_points,
            _punctuation_split_points,
        ):
            self._cutters.append(splitter)
            if (
                self.encode(ByteStringArray.of(pa.array([_PROBE])))[0].tolist()
                != expected_ids
            ):
                self._cutters.pop()

    def encode(self, texts: ByteStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[texts.offsets] = True
        for positions in [splitter(texts.data, is_start) for splitter in self._cutters]:
            is_start[positions] = True
        # An added token changes how adjacent whitespace is split, so a text that contains one is not chunked.
        added_positions = [
            pos
            for match in self._added_token.finditer(texts.data)
            for pos in range(*match.span())
        ]
        for text_index in np.unique(texts.owners(np.array(added_positions, np.int64))):
            is_start[texts.offsets[text_index] + 1 : texts.offsets[text_index + 1]] = (
                False
            )
        split_points = np.flatnonzero(is_start)
        dict_encoded = pc.dictionary_encode(
            ByteStringArray(texts.data, split_points).to_arrow()
        )
        ids = ByteStringArray.of(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.data.view(np.uint32),
            ids.offsets[np.searchsorted(split_points, texts.offsets[1:])] // 4,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return packed token ids for distinct chunks. The hash table is built on them, not on the larger cache."""
        positions = pc.index_in(self._chunks, chunks)
        cache_hits = positions.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(chunks)), cache_hits)
        cached_ids = self._ids.filter(positions.is_valid())
        new_ids = self._ask_tokenizer(chunks.take(cache_misses))
        self._remember(chunks.take(cache_misses), new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([cache_hits, cache_misses]))
        )

    def _ask_tokenizer(self, chunks: pa.Array) -> pa.Array:
        ids = [np.zeros(0, np.uint32)]
        sizes = [np.zeros(0, np.int64)]
        for _, batch in ByteStringArray.of(chunks).batches(_LIBRARY_CALL_BYTES):
            words = [
                chunk.decode(errors="replace")
                for chunk in batch.to_arrow().to_numpy(zero_copy_only=False)
            ]
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.uint32))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
            )
        return ByteStringArray(
            np.concatenate(ids).view(np.uint8),
            4 * sizes_to_offsets(np.concatenate(sizes)),
        ).to_arrow()

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        """Cache the chunks if they fit within the size limit. Chunks seen first tend to be the most frequent."""
        if (
            sum(array.nbytes for array in (self._chunks, self._ids, chunks, ids))
            <= _REMEMBERED_BYTES
        ):
            self._chunks, self._ids = pa.concat_arrays(
                [self._chunks, chunks]
            ), pa.concat_arrays([self._ids, ids])
