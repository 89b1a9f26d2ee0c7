"""Encode texts with the ``tokenizers`` library, caching token ids per word when that gives identical output."""

from __future__ import annotations

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabwright.llm import batches

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 2**24
_BYTES_PER_CALL = 2**16


def splits_at_spaces(definition: str) -> bool:
    """Return whether encoding each word with its leading space gives the same ids as encoding the whole text.

    This holds for plain byte-level BPE, whose split pattern never joins a space to the preceding character.
    """
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and " " not in token["content"]
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", [])
        )
    )


class TextEncoder:
    """Encodes a batch of texts into concatenated token ids and per-text token counts."""

    def __init__(self, definition: str, special_tokens_as_text: bool) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = special_tokens_as_text

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), np.uint32), np.array(
            list(map(len, ids_per_text)), np.int64
        )


class CachedWordEncoder(TextEncoder):
    """Encodes texts using a bounded word cache. Matches :class:`TextEncoder` when :func:`splits_at_spaces` is true."""

    def __init__(self, definition: str, special_tokens_as_text: bool) -> None:
        super().__init__(definition, special_tokens_as_text)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @staticmethod
    def _ends_word(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return whether each position follows a visible ASCII character or a two-byte UTF-8 character above U+00BF."""
        last_byte = data.take(ends - 1, mode="clip")
        lead_byte = data.take(ends - 2, mode="clip")
        return ((last_byte > batches.SPACE) & (last_byte < 0x7F)) | (
            (lead_byte >= 0xC3) & (lead_byte <= 0xDF) & (ends > 1)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those the tokenizer will split again to reduce its per-text overhead."""
        data, offsets = batches.flatten_texts(words)
        boundaries = offsets[1:-1]
        must_split = (data[boundaries] != batches.SPACE) | ~self._ends_word(
            data, boundaries
        )
        splits = [
            0,
            *boundaries[must_split | batches.run_starts(boundaries // 2048)].tolist(),
            len(data),
        ]
        texts = [str(data[start:end], "utf-8") for start, end in pairwise(splits)]
        text_batches = (
            texts[chunk]
            for chunk in batches.slice_by_size(np.diff(splits), _BYTES_PER_CALL)
        )
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(batch, False, False)
            for batch in text_batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(batches.sizes_to_offsets(self._token_bytes[ids]), offsets),
            ids,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding any cache misses. The words must be distinct."""
        match_idx = pc.index_in(self._words, value_set=words)
        hit_idx = match_idx.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[hit_idx] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        all_ids = pa.concat_arrays([self._ids.filter(match_idx.is_valid()), new_ids])
        if (
            len(self._words) < _MAX_CACHED_WORDS
            and self._words.nbytes < _MAX_CACHED_BYTES
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return all_ids.take(
            np.argsort(np.concatenate([hit_idx, np.flatnonzero(is_new)]))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = batches.flatten_texts(texts)
        spaces = np.flatnonzero(data == batches.SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._ends_word(data, spaces)]] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(batches.binary_array(data, boundaries))
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )
