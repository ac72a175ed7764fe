"""Read a tokenizer file once on the driver and broadcast it, so executors do not need a local copy."""

import hashlib
import json
import os
from collections.abc import Callable
from functools import cache
from importlib.metadata import version
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

Encode = Callable[[str], np.ndarray]

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_FILE_BYTES = 64 << 20

# Split pattern of the ByteLevel pre-tokenizer. The alternatives in the group are matched without backtracking.
_BYTE_LEVEL_SPLIT = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Printable bytes, which ByteLevel maps to the character with the same code point.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class SharedTokenizer:
    """A broadcast tokenizer, loaded from a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file in ``folder``.

    ``folder`` defaults to ``$TOKENIZER_DIR``. ``version`` is a digest of the file and the library name and version.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARIES or path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is not a .json or .model tokenizer of at most {_MAX_FILE_BYTES} bytes."
            )
        self._library = _LIBRARIES[path.suffix]
        content = path.read_bytes()
        self.version = hashlib.sha256(
            f"{self._library} {version(self._library)} ".encode() + content
        ).hexdigest()
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encoder(self) -> Encode:
        """Return a function that encodes text to 32-bit token ids without added tokens, truncation or padding."""
        # Workers reuse broadcast values across tasks, so cache the encoder in the broadcast value.
        state = self._shared.value
        if "encoder" not in state:
            load_encoder = (
                _load_sentencepiece_encoder
                if self._library == "sentencepiece"
                else _load_json_encoder
            )
            state["encoder"] = load_encoder(state["content"])
        return state["encoder"]


def _load_sentencepiece_encoder(content: bytes) -> Encode:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: np.array(processor.encode(text), np.uint32)


def _load_json_encoder(content: bytes) -> Encode:
    """Build an encoder matching ``tokenizers``. Plain byte-level BPE uses ``tiktoken``, which is four times as fast."""

    @cache
    def load_hf_tokenizer() -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_hf(text: str) -> np.ndarray:
        return np.array(
            load_hf_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    config = json.loads(content)
    ranks = _byte_ranks(config)
    if not ranks:
        return encode_with_hf
    encoding = tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode_with_tiktoken(text: str) -> np.ndarray:
        if any(token in text for token in added_tokens):
            return encode_with_hf(text)
        try:
            return encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex fails on a run of about a million spaces.
            return encode_with_hf(text)

    return encode_with_tiktoken


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids follow its merge order, or return None otherwise."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return None
    unprintable = sorted(set(range(256)).difference(_VISIBLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    merged_tokens = [
        "".join(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    ]
    tokens = [*char_to_byte, *merged_tokens]
    if any(model["vocab"].get(token) != rank for rank, token in enumerate(tokens)):
        return None
    return {
        bytes(map(char_to_byte.get, token)): rank for rank, token in enumerate(tokens)
    }
