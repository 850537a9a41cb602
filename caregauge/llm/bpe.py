"""Byte pair encoding (BPE) and decoding using the vocabulary from a ``tokenizers`` JSON file.

Output matches that library with special token insertion, truncation and padding disabled. Within a batch, each
distinct word is pre-tokenized once and each distinct pre-token is merged once (see ``merges``).
"""

import json
import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    as_binary,
    flatten_bytes,
    apply_arrow_udf,
    lengths_to_offsets,
)
from caregauge.llm.merges import Merges
from caregauge.llm.words import TokenizedTexts

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and other bytes to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=256)
)

# Preprocessing used by common lowercase vocabularies with an end-of-word suffix. It drops whitespace, so words
# can be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Cyrillic, punctuation and Chinese characters that are already NFC-normalized and stable across Unicode
# versions, excluding the apostrophe. _WORD_PATTERN splits such words around digits and between letters and symbols.
_FAST_PATH_WORD_PATTERN = "^[!-&(-~¡-ɏЀ-џ‐-‧一-龥]+$"
_SIGN, _LETTER, _DIGIT, _SPACE = range(4)
# This byte never occurs in valid UTF-8, so it distinguishes an added token from identical ordinary text.
_ADDED_TOKEN_MARKER = b"\xff"


@lru_cache
def _build_character_classes() -> np.ndarray:
    char_classes = np.full(1 << 16, _SIGN, np.uint8)
    characters = "".join(map(chr, range(1 << 16)))
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_DIGIT, r"\p{N}+"),
        (_SPACE, " "),
    ):
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _pre_tokenize_fast(words: pa.Array) -> pa.ListArray:
    """Pre-tokenize words matching ``_FAST_PATH_WORD_PATTERN`` in one vectorized pass."""
    text = " ".join([*words.to_numpy(zero_copy_only=False), ""]).lower()
    char_classes = _build_character_classes()[
        np.frombuffer(text.encode("utf-16-le"), "<u2")
    ]
    starts = np.flatnonzero(
        (np.diff(char_classes, prepend=_SPACE) != 0) | (char_classes == _DIGIT)
    )
    data = np.frombuffer(text.encode(), np.uint8)
    pre_tokens = as_binary(
        data, np.append(np.flatnonzero(data >> 6 != 2)[starts], len(data))
    ).cast(pa.binary())
    spaces = np.flatnonzero(char_classes[starts] == _SPACE)
    return pa.ListArray.from_arrays(
        np.append(0, spaces - np.arange(len(spaces))),
        pre_tokens.filter(char_classes[starts] != _SPACE),
    )


class _Codec:
    """Encodes and decodes Arrow arrays using a parsed tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            or (
                config["normalizer"]
                and any(token["normalized"] for token in added_tokens)
            )
        ):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = Merges(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
            max(vocab.values()) + 1,
        )
        code_points = {byte: code for code, byte in _NON_PRINTABLE_BYTES.items()}
        self._byte_ids, self._last_byte_ids = (
            np.array(
                [
                    vocab[chr(code_points.get(byte, byte)) + suffix]
                    for byte in range(256)
                ]
            )
            for suffix in ("", word_suffix)
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        pipeline_config = config | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        pipeline = tokenizers.Tokenizer.from_str(json.dumps(pipeline_config))
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._decoder = pipeline.decoder
        self._by_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == _WORD_PRE_TOKENIZERS
            and not re.search(r"\s", "".join(self._added))
        )

    def _cut(self, text: str) -> list[bytes]:
        """Pre-tokenize arbitrary text with the configured normalizer and pre-tokenizer."""
        pre_tokens = []
        for index, part in enumerate(re.split(f"({self._added_pattern})", text)):
            if index % 2:
                pre_tokens.append(_ADDED_TOKEN_MARKER + part.encode())
            elif part:
                splits = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pre_tokens += [
                    token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
                    for token, _ in splits
                ]
        return pre_tokens

    def _cut_all(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._cut(text.decode(errors="replace")) for text in texts.to_pylist()],
            pa.list_(pa.binary()),
        )

    def _cut_words(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize words. Most take the fast path, as lowercasing is the only normalization they need."""
        strings = words.view(pa.large_string())
        fast_mask = pc.and_not(
            pc.match_substring_regex(strings, _FAST_PATH_WORD_PATTERN),
            pc.match_substring_regex(strings, self._added_pattern),
        )
        slow_mask = pc.invert(fast_mask)
        order = np.argsort(slow_mask.to_numpy(zero_copy_only=False), kind="stable")
        pre_tokens = pa.concat_arrays(
            [
                _pre_tokenize_fast(strings.filter(fast_mask)),
                self._cut_all(words.filter(slow_mask)),
            ]
        )
        return pre_tokens.take(np.argsort(order, kind="stable"))

    def _merge(self, pre_tokens: pa.ListArray) -> pa.ListArray:
        """Apply BPE merges and return the token IDs for each list of pre-tokens."""
        added_tokens = pa.array(
            [_ADDED_TOKEN_MARKER + token.encode() for token in self._added], pa.binary()
        )
        dict_encoded = pa.concat_arrays(
            [added_tokens, pre_tokens.flatten()]
        ).dictionary_encode()
        data, offsets = flatten_bytes(dict_encoded.dictionary[len(added_tokens) :])
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        added_ids = pa.array(
            [[token_id] for token_id in self._added.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays(
            [added_ids, pa.ListArray.from_arrays(offsets, tokens.astype(np.int32))]
        )
        return _joined(
            ids.take(dict_encoded.indices[len(added_tokens) :]), pre_tokens.offsets
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_words:
            return self._merge(self._cut_all(texts.cast(pa.binary()).fill_null(b"")))
        words = TokenizedTexts(texts)
        return _joined(
            self._merge(self._cut_words(words.vocabulary)).take(words.ids),
            words.offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if self._decoder:
            return pa.array(
                [
                    self._decoder.decode(token_list)
                    for token_list in token_lists.to_pylist()
                ],
                pa.string(),
            )
        return pc.binary_join(token_lists, " ")


def _joined(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


@lru_cache(maxsize=2)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose definition is serialized with the tasks, so only the driver needs the vocabulary file."""

    definition: str = field(repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a tokenizer from ``path``, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        _get_codec(definition)
        return cls(definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _get_codec(self.definition).encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return _get_codec(self.definition).decode(ids)


def encode(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add or replace ``output_col`` with the token IDs of each row's full text.

    Null or empty text produces an empty array. Rows are processed independently, without a shuffle.
    """
    return df.withColumn(
        output_col,
        apply_arrow_udf(tokenizer.encode, "array<int>", F.col(text_col).cast("string")),
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add or replace ``output_col`` with the text decoded from each row's token IDs.

    Null and unknown IDs are skipped, and a null array decodes to an empty string.
    """
    return df.withColumn(
        output_col, apply_arrow_udf(tokenizer.decode, "string", ids_col)
    )


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single UDF, saving a round trip to the Python workers."""

    def encode_decode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"token_ids": ids, "decoded": tokenizer.decode(ids)}

    result = apply_arrow_udf(
        encode_decode_batch,
        "token_ids array<int>, decoded string",
        F.col(text_col).cast("string"),
    )
    return df.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )
