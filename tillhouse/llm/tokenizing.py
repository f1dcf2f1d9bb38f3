"""Encode texts as token ids using a pretrained ``tokenizers`` file."""

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    SPACE_BYTE,
    BoundedCache,
    strings_to_buffers,
    lengths_to_offsets,
    to_python_strings,
    buffers_to_strings,
)

_PARTS_PER_TEXT = 128
_TEXTS_PER_CALL = 64


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produces the same ids as running the tokenizer on whole texts, without adding special tokens.

    A byte-level tokenizer never merges whitespace with a preceding visible character. For such tokenizers, texts are
    split at those boundaries and each distinct part is tokenized once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known_parts = BoundedCache(self._encode_parts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text within them. Texts must be non-null."""
        if self._token_bytes is None:
            id_lists = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in to_python_strings(texts)
            ]
            ids = pa.array(id_lists, pa.large_list(pa.uint32()))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, offsets = strings_to_buffers(
            pa.array(to_python_strings(texts), pa.large_string())
        )
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        parts = buffers_to_strings(data, split_points).dictionary_encode()
        ids = self._known_parts(parts.dictionary).take(parts.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        """Concatenate parts where safe, tokenize them, and recover each part's ids from the token byte lengths."""
        data, offsets = strings_to_buffers(parts)
        chunk_offsets = np.union1d(
            offsets[::_PARTS_PER_TEXT], offsets[~_find_safe_split_points(data)[offsets]]
        )
        token_ids = []
        for texts in batched(
            to_python_strings(buffers_to_strings(data, chunk_offsets)), _TEXTS_PER_CALL
        ):
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                token_ids += encoding.ids
        ids = np.array(token_ids, np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets (both ends included), true where a space or newline follows a visible character."""
    is_visible_char_end = (data > SPACE_BYTE) & (data < 0x7F)
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace.
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = (
        (data[1:] == SPACE_BYTE) | (data[1:] == ord("\n"))
    ) & is_visible_char_end[:-1]
    return is_safe


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    model = definition["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    has_subword_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    matches_whitespace = any(
        token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
        for token in added_tokens
    )
    if (
        not is_byte_level
        or model.get("type") != "BPE"
        or definition["normalizer"]
        or has_subword_affixes
        or matches_whitespace
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int64)
