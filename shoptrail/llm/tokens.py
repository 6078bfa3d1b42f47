"""Encode texts to token ids using a ``tokenizers`` file, encoding each distinct word only once."""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tiktoken import Encoding
from tokenizers import Tokenizer

_BYTES_AT_ONCE = 1 << 23
_LONGEST_PLAIN_PIECE = 256

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte lookup tables: possible first bytes of whitespace, ASCII letters, and non-Latin bytes.
_BYTES = np.arange(256)
_MAY_START_SPACE = np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_NOT_LATIN = (_BYTES == 0) | (_BYTES > 0xC8)


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, including the end offset, and data bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.Array:
    """Build a binary array delimited by byte ``offsets``, without copying ``content``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer to send to tasks, with the narrowest ``id_type`` that fits its ids.

    ``ranks`` maps token bytes to ids for a plain byte-level BPE tokenizer, and is None otherwise.
    """

    definition: str
    end_id: int
    id_type: np.dtype
    ranks: dict[bytes, int] | None
    added: list[str]

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a vocabulary from a ``tokenizers`` file."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(definition := tokenizer.to_str())
        id_type = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return cls(
            definition, end_id, id_type, _extract_bpe_ranks(config), added_tokens
        )


def _extract_bpe_ranks(config: dict) -> dict[bytes, int] | None:
    """Return the token ranks of a plain byte-level BPE with ids in merge order, otherwise None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or not pre_tokenizer["use_regex"]
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        or any(
            delimiter in token["content"] for token in added for delimiter in " \n.,"
        )
    ):
        return None
    # Printable bytes map to their own character; the rest map to code points starting at U+0100.
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(code): byte for code, byte in enumerate(non_printable, 0x100)}
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if char_to_byte.keys() - vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }


class TextEncoder:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``, plus an EOS id.

    Byte-level BPE tokens never span the whitespace before a word, or a letter followed by a comma
    or period. Texts are split at those boundaries, and each distinct piece is encoded once. Short
    Latin pieces use tiktoken, which applies the same merges several times faster. All other pieces
    fall back to the original tokenizer, as do whole texts for other tokenizer types.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._width = vocabulary.id_type.itemsize
        may_start_added = np.isin(
            _BYTES, [token.encode()[0] for token in vocabulary.added]
        )
        self._is_unusual = _NOT_LATIN | may_start_added
        self._starts_word = ~(_MAY_START_SPACE | may_start_added)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary.definition)

    @cached_property
    def _merger(self) -> Encoding:
        ranks = self._vocabulary.ranks
        separator = {"\0": max(ranks.values()) + 1}
        return Encoding(
            "pieces",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separator,
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Encode ``texts`` in batches of a few MB, yielding each slice and its packed token ids."""
        offsets, content = to_offsets_and_bytes(texts.fill_null(""))
        batch_starts = np.unique(offsets[:-1] // _BYTES_AT_ONCE, return_index=True)[1]
        for start, end in pairwise([*batch_starts, len(texts)]):
            bounds = offsets[start : end + 1]
            yield slice(start, end), self._encode(
                bounds - bounds[0], content[bounds[0] : bounds[-1]]
            )

    def _encode(self, offsets: np.ndarray, content: np.ndarray) -> pa.Array:
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = True
        if self._vocabulary.ranks:
            spaces = np.flatnonzero(
                (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
            )
            is_boundary[
                spaces[
                    self._starts_word[content[spaces + 1]] & ~is_boundary[spaces + 1]
                ]
            ] = True
            punctuation = np.flatnonzero((content == ord(".")) | (content == ord(",")))
            is_boundary[punctuation[_IS_LETTER[content[punctuation - 1]]]] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_binary_array(boundaries, content).dictionary_encode()
        starts, ids = to_offsets_and_bytes(
            self._ids(pieces.dictionary).take(pieces.indices)
        )
        starts = starts[np.searchsorted(boundaries, offsets)] // self._width
        ids = np.insert(
            ids.view(self._vocabulary.id_type), starts[1:], self._vocabulary.end_id
        )
        return to_binary_array((starts + np.arange(len(starts))) * self._width, ids)

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids packed as a binary value. Pieces must be non-empty."""
        use_tiktoken = np.zeros(len(pieces), bool)
        if self._vocabulary.ranks and len(pieces):
            offsets, content = to_offsets_and_bytes(pieces)
            use_tiktoken = ~np.logical_or.reduceat(
                self._is_unusual[content], offsets[:-1]
            )
            use_tiktoken &= np.diff(offsets) <= _LONGEST_PLAIN_PIECE
        encoded = [
            self._tokenized(pieces.filter(~use_tiktoken)),
            self._merged(pieces.filter(use_tiktoken)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(use_tiktoken, kind="stable"))
        )

    def _tokenized(self, pieces: pa.Array) -> pa.Array:
        texts = (piece.as_py().decode(errors="replace") for piece in pieces)
        token_ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return pa.array(
            (np.array(ids, self._vocabulary.id_type).tobytes() for ids in token_ids),
            pa.binary(),
        )

    def _merged(self, pieces: pa.Array) -> pa.Array:
        if not len(pieces):
            return pieces
        offsets, content = to_offsets_and_bytes(pieces)
        delimited_text = (
            np.insert(content, offsets[1:], 0).tobytes().decode(errors="replace")
        )
        ids = self._merger.encode_to_numpy(delimited_text, allowed_special="all")
        ends = np.flatnonzero(ids == self._merger.max_token_value)
        ids = np.delete(ids, ends).astype(self._vocabulary.id_type)
        return to_binary_array(
            np.append(0, ends - np.arange(len(ends))) * self._width, ids
        )
