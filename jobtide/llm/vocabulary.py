"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from jobtide.llm.arrays import to_list_array
from jobtide.llm.merge_table import MergeTable

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_ALPHABET = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]
_TO_BYTES = {ord(char): byte for byte, char in enumerate(_ALPHABET)}

# Default word pattern of the byte-level pre-tokenizer, used when the file doesn't define one.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin, Greek, Cyrillic, general punctuation, kana, common ideographs and Hangul syllables: blocks
# whose categories, case mappings and compositions are the same in all current Unicode versions.
_STABLE_UNICODE_RANGES = (
    r"\x00-\u052f\u2000-\u2064\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"
)
_VERSION_DEPENDENT = re.compile(f"[^{_STABLE_UNICODE_RANGES}]")
# Whitespace in those blocks, excluding U+0020.
_NON_SPACE_WHITESPACE = r"\t-\r\x85\xa0\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_WORD_CACHE_SIZE = 200_000


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_TO_BYTES).encode("latin-1")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _build_normaliser(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so the word-final sigma rule must not apply.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            pattern = f"[{_NON_SPACE_WHITESPACE}][ {_NON_SPACE_WHITESPACE}]*| [ {_NON_SPACE_WHITESPACE}]+"
            return partial(re.compile(pattern).sub, " ")
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(pre_tokenizer: dict | None) -> str:
    match _get_component_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _PRETOKENIZER_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {pre_tokenizer}")


def _compile_with_explicit_classes(pattern: str) -> re.Pattern:
    """Compile a pattern with its letter, number and whitespace classes expanded.

    ``re`` lacks these classes or defines them differently. The expansions cover more than the
    stable Unicode ranges, since composing an accent can produce a character outside them.
    """
    class_chars = {r"\s": f" {_NON_SPACE_WHITESPACE}"}
    for category in "LN":
        chars = (
            c for c in map(chr, range(0xD800)) if unicodedata.category(c)[0] == category
        )
        class_chars[rf"\p{{{category}}}"] = "".join(chars)

    def expand_class(match: re.Match) -> str:
        char_class = r"[^\s]" if match[0] == r"\S" else f"[{match[0].strip('[]')}]"
        return re.sub(r"\\s|\\p\{[LN]\}", lambda m: class_chars[m[0]], char_class)

    return re.compile(re.sub(r"\[.*?\]|\\[sS]|\\p\{[LN]\}", expand_class, pattern))


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in definition["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    decoders = {
        step["type"] for step in _get_component_steps(definition["decoder"], "decoders")
    }
    if model["type"] != "BPE" or any(options) or decoders - {"ByteLevel"}:
        raise ValueError("only plain byte-level BPE vocabularies are supported")


class _WordCache(dict):
    """Two-generation cache of word encodings. Entries unused for a full generation are evicted."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _WORD_CACHE_SIZE:
            self._older = self.copy()
            self.clear()
        ids = self[word] = self._older.pop(word, None) or self._encode(word)
        return ids


class Vocabulary:
    """Encodes text to token ids and decodes them back.

    Raises ``ValueError`` for a tokenizer file whose behaviour it can't reproduce exactly. Special
    tokens in a text keep their ids, none are added, and nothing is truncated or padded.
    """

    def __init__(self, content: bytes):
        definition = json.loads(content)
        _check_supported(definition)
        model = definition["model"]
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        steps = _get_component_steps(definition["normalizer"], "normalizers")
        self._normalisers = [_build_normaliser(step) for step in steps]
        self._word = _compile_with_explicit_classes(
            _get_word_pattern(definition["pre_tokenizer"])
        )
        without_model = {
            **definition,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = Tokenizer.from_str(
            json.dumps({**without_model, "added_tokens": []})
        )

        self._read_merges(model)
        self._read_pieces(
            model["vocab"], is_byte_level=definition["decoder"] is not None
        )
        self._recent = _WordCache(self._encode_word)

    def _read_merges(self, model: dict) -> None:
        """Build the merge table. An end-of-word suffix adds 256 symbols for word-final bytes."""
        suffix = model.get("end_of_word_suffix")
        symbols = _ALPHABET + ([char + suffix for char in _ALPHABET] if suffix else [])
        symbol_count = len(symbols)
        tokens = {name: index for index, name in enumerate(symbols)}
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in tokens or right not in tokens or left + right in tokens:
                raise ValueError(
                    f"merge {merge} doesn't make a new token of two earlier ones"
                )
            merges.append((tokens[left], tokens[right]))
            tokens[left + right] = len(tokens)
        self._final_shift = symbol_count - 256
        self._table = MergeTable(symbol_count, merges)
        self._packed_ids = [struct.pack("<I", model["vocab"][name]) for name in tokens]

    def _read_pieces(self, vocab: dict[str, int], is_byte_level: bool) -> None:
        """Build the id-to-bytes lookup. With no decoder, raw tokens are joined with spaces."""
        to_bytes = _token_to_bytes if is_byte_level else str.encode
        pieces = {
            id_: to_bytes(name)
            for name, id_ in vocab.items()
            if name not in self._special
        }
        pieces |= {id_: name.encode() for name, id_ in self._special.items()}
        self._pieces = pa.array(
            [pieces.get(id_) for id_ in range(max(pieces) + 1)], pa.binary()
        )
        self._separator = b"" if is_byte_level else b" "

    def _encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        tokens = self._table.encode(
            symbols[:-1] + chr(ord(symbols[-1]) + self._final_shift)
        )
        return b"".join([self._packed_ids[token] for token in tokens])

    def _words(self, text: str) -> list[str]:
        """Normalise a text and split it into words.

        Falls back to the slower ``tokenizers`` implementation if the text has characters that may
        differ between Unicode versions.
        """
        if _VERSION_DEPENDENT.search(text):
            if self._splitter.normalizer:
                text = self._splitter.normalizer.normalize_str(text)
            pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(text)
            return [_token_to_bytes(word).decode() for word, _ in pre_tokens]
        for normalise in self._normalisers:
            text = normalise(text)
        return self._word.findall(text)

    def _encode_stretches(self, text: str) -> Iterator[bytes]:
        for segment in self._at_special.split(text):
            if segment in self._special:
                yield struct.pack("<I", self._special[segment])
            else:
                yield b"".join(map(self._recent.__getitem__, self._words(segment)))

    def encode(self, text: str) -> bytes:
        """Encode a text as token ids, packed as little-endian unsigned 32-bit integers."""
        return b"".join(self._encode_stretches(text))

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of ids, skipping null and unknown ids. A null list gives empty text."""
        sizes = pc.list_value_length(sequences).fill_null(0).to_numpy()
        ids = sequences.flatten().fill_null(-1).to_numpy()
        pieces = self._pieces.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._pieces)))
        )
        if pieces.null_count:
            rows = np.repeat(np.arange(len(sizes)), sizes)
            sizes = np.bincount(
                rows[np.asarray(pieces.is_valid())], minlength=len(sizes)
            )
        joined = pc.binary_join(
            to_list_array(pieces.drop_null(), sizes), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )
