"""Broadcast pretrained tokenizer vocabularies to the executors and tokenize individual words."""

import base64
import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession

from martkit.llm.ragged import Ragged

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
# The pre-tokenization pattern used to train the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

Encoder = Callable[[Sequence[str]], Ragged]


class Vocabulary:
    """A SentencePiece `.model` or `.tiktoken` rank file, broadcast so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | Path):
        loaders = {
            ".model": _load_sentencepiece_encoder,
            ".tiktoken": _load_tiktoken_encoder,
        }
        if Path(path).suffix not in loaders:
            raise ValueError(f"{path} is neither a .model nor a .tiktoken file")
        self._read = loaders[Path(path).suffix]
        self._content = spark.sparkContext.broadcast(Path(path).read_bytes())

    @cached_property
    def _loaded(self) -> tuple[Encoder, np.ndarray]:
        return self._read(self._content.value)

    def encode(self, words: Sequence[str]) -> Ragged:
        """Tokenize each word as if it followed a space in running text."""
        return self._loaded[0](words)

    @property
    def is_raw_bytes(self) -> np.ndarray:
        """A mask, indexed by token ID, of byte-fallback tokens for out-of-vocabulary characters."""
        return self._loaded[1]


def default_vocabularies(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> list[Vocabulary]:
    """Load one vocabulary per format from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"name the folder of vocabulary files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return [Vocabulary(spark, Path(tokenizer_dir, name)) for name in DEFAULT_FILES]


def _load_sentencepiece_encoder(content: bytes) -> tuple[Encoder, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(words: Sequence[str]) -> Ragged:
        pieces = model.encode(list(words), num_threads=1)
        tokens = np.fromiter(chain.from_iterable(pieces), np.int32)
        return Ragged.from_lengths(tokens, np.fromiter(map(len, pieces), np.int64))

    return encode, np.array(model.is_byte(list(range(len(model)))))


def _load_tiktoken_encoder(content: bytes) -> tuple[Encoder, np.ndarray]:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    byte_lengths = np.zeros(model.n_vocab, np.int64)
    is_raw_bytes = np.zeros(model.n_vocab, bool)
    byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
    is_raw_bytes[list(ranks.values())] = [
        "\ufffd" in token.decode(errors="replace") for token in ranks
    ]

    def encode(words: Sequence[str]) -> Ragged:
        text = " ".join(["", *words])
        tokens = model.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        byte_offsets = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) == ord(" ")
        )
        token_offsets = np.searchsorted(
            np.cumsum(byte_lengths[tokens]), byte_offsets, side="right"
        )
        return Ragged(tokens, np.append(token_offsets, len(tokens)))

    return encode, is_raw_bytes
