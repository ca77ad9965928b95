"""Tokenization of texts of any length, using a tokenizer file from the ``tokenizers`` library."""

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No pre-token spans this boundary, so a text can safely be split here and encoded in chunks.
_CHUNK_BOUNDARY = re.compile(r"(?<=\S)[ \n]|\Z")
_CHUNK_CHARS = 50_000


class TextEncoder:
    """Encodes text to the same ids as ``tokenizers`` with ``add_special_tokens=False`` and no truncation or padding.

    The tokenizer file is read on the driver and broadcast. Plain byte-level BPE uses ``tiktoken``, which applies the
    same merges about four times as fast. Encoding falls back to ``tokenizers`` for all other tokenizer types, and for
    chunks that contain a special token or are oversized because they have no split point.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(definition)
        self._special_tokens = [token["content"] for token in config["added_tokens"]]
        self._definition = spark.sparkContext.broadcast(definition)
        self._fast = (
            spark.sparkContext.broadcast(_to_tiktoken_encoding(config))
            if _is_plain_byte_bpe(config)
            else None
        )
        self._general: Tokenizer | None = None

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """Yield the token ids of the full text as consecutive arrays."""
        if self._fast is None:
            yield self._encode_generally(text)
            return
        start = 0
        while start < len(text):
            chunk = text[
                start : _CHUNK_BOUNDARY.search(text, start + _CHUNK_CHARS).start()
            ]
            needs_fallback = len(chunk) > 2 * _CHUNK_CHARS or any(
                token in chunk for token in self._special_tokens
            )
            yield (
                self._encode_generally(chunk)
                if needs_fallback
                else self._fast.value.encode_to_numpy(chunk)
            )
            start += len(chunk)

    def _encode_generally(self, text: str) -> np.ndarray:
        if self._general is None:
            self._general = Tokenizer.from_str(self._definition.value)
            self._general.no_truncation()
            self._general.no_padding()
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra processing and with token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        ),
    ]
    merged_ids = [model["vocab"][token] for token in _merged_tokens(model)]
    has_all_bytes = _byte_alphabet().keys() <= model["vocab"].keys()
    return (
        has_all_bytes
        and not any(unsupported_options)
        and all(first < second for first, second in pairwise(merged_ids))
    )


def _merged_tokens(model: dict) -> list[str]:
    return ["".join(merge).replace(" ", "") for merge in model["merges"]]


def _byte_alphabet() -> dict[str, int]:
    """Map BPE alphabet characters to bytes. Printable bytes represent themselves; the rest use U+0100 onwards."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    model = config["model"]
    alphabet = _byte_alphabet()
    ranks = {
        bytes(map(alphabet.get, token)): model["vocab"][token]
        for token in [*alphabet, *_merged_tokens(model)]
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
