"""Load tokenizer files and use them to encode text in Spark tasks."""

import hashlib
import json
import os
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

ID_BYTES = 4
DEFAULT_FILE = "byte_bpe_50k.json"

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Byte-level vocabularies map these bytes, in order, to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file broadcast to the executors, so they do not need a local copy."""

    library: str
    digest: str
    content: Broadcast
    ranked: Broadcast

    def encoder(self) -> Callable[[str], bytes]:
        """Return a function that encodes text as little-endian uint32 token ids.

        No special tokens, truncation or padding are applied. Create one encoder per task. Plain
        byte-level vocabularies use tiktoken, which produces the same ids several times faster.
        Texts that contain added tokens or exceed the limits of its pre-tokenizer fall back to the
        file's own library.
        """
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content.value)
            return lambda text: pack_ids(processor.encode(text))
        get_tokenizer = cache(lambda: _deserialize_tokenizer(self.content.value))

        def encode(text: str) -> bytes:
            return pack_ids(get_tokenizer().encode(text, add_special_tokens=False).ids)

        if self.ranked.value is None:
            return encode
        ranks, added_tokens = self.ranked.value
        encoding = tiktoken.Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode_with_tiktoken(text: str) -> bytes:
            if any(token in text for token in added_tokens):
                return encode(text)
            try:
                return (
                    encoding.encode_to_numpy(text).astype("<u4", copy=False).tobytes()
                )
            except ValueError:
                return encode(text)

        return encode_with_tiktoken


def load_tokenizer(spark: SparkSession, path: str | None = None) -> SharedTokenizer:
    """Load and broadcast a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    Defaults to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. The digest depends on both the file content
    and the library version.
    """
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    if file.suffix not in _LIBRARIES:
        raise ValueError(f"{file} is neither a .json nor a .model file")
    library = _LIBRARIES[file.suffix]
    content = file.read_bytes()
    digest = hashlib.sha256(
        f"{library} {version(library)}\n".encode() + content
    ).hexdigest()
    ranks = _merge_ranks(content) if library == "tokenizers" else None
    return SharedTokenizer(
        library, digest, *map(spark.sparkContext.broadcast, (content, ranks))
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _deserialize_tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _merge_ranks(content: bytes) -> tuple[dict[bytes, int], list[str]] | None:
    """Return tiktoken merge ranks and the added tokens, or None if the tokenizer is incompatible.

    Merging by lowest id must reproduce the file's merges. This holds for plain byte-level BPE where
    ids follow merge order and each token's bytes merge back into that token.
    """
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or model.get("dropout")
        or pre_tokenizer.get("add_prefix_space", True)
        or not pre_tokenizer.get("use_regex", True)
    ):
        return None
    byte_to_codepoint = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}
    byte_tokens = [chr(byte_to_codepoint.get(byte, byte)) for byte in range(256)]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    vocab = model["vocab"]
    tokenize = _deserialize_tokenizer(content).model.tokenize
    if any(
        [part.value for part in tokenize(token)] != [token]
        for token in byte_tokens + merged_tokens
    ):
        return None
    if any(
        vocab[earlier] >= vocab[later] for earlier, later in pairwise(merged_tokens)
    ):
        return None
    codepoint_to_byte = {
        codepoint: byte for byte, codepoint in byte_to_codepoint.items()
    }
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in byte_tokens + merged_tokens
    }
    return ranks, [token["content"] for token in config.get("added_tokens", [])]
