"""Text tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from meterhouse.llm.words import split_at_offsets, prefix_sums

TOKEN_ID = np.dtype("<u4")
MAX_CACHED_PIECES = 500_000
MODEL_EXTRAS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")

DELIMITERS = b",.\n"
IS_DELIMITER = bytes(byte in DELIMITERS for byte in range(256))
IS_ASCII_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
# In UTF-8, every Unicode whitespace character starts with a byte <= 0x20 or one of these four lead bytes.
IS_NON_SPACE_START = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level tokenizer never merges across the start of a word, so texts are split there and each distinct piece is
    encoded once per task and cached. Other tokenizers encode whole texts. The file is read on the driver and broadcast.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _supports_per_word_encoding(config) else None
        )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, texts: Sequence[bytes], eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the ``len(texts) + 1`` offsets."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        ids, offsets = (
            self._tokenize(texts)
            if self._token_bytes is None
            else self._by_pieces(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _by_pieces(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces, first_piece_indices = _split_word_pieces(texts)
        distinct = pieces.dictionary_encode()
        packed_ids = self._recall(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, byte_offsets, data = (
            pa.array(packed_ids, pa.large_binary()).take(distinct.indices).buffers()
        )
        offsets = (
            np.frombuffer(byte_offsets, np.int64)[first_piece_indices]
            // TOKEN_ID.itemsize
        )
        return np.frombuffer(data, TOKEN_ID, count=offsets[-1]), offsets

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        self._learn(list(filterfalse(self._known.__contains__, pieces)))
        return list(map(self._known.__getitem__, pieces))

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode and cache new pieces. Those starting a word are concatenated, then split back by token byte length."""
        data = b"".join(pieces)
        byte_offsets = prefix_sums(list(map(len, pieces)))
        chunk_offsets = np.union1d(
            0, byte_offsets[~_word_start_mask(data, byte_offsets)[byte_offsets]]
        )
        ids, _ = self._tokenize(split_at_offsets(data, chunk_offsets).to_pylist())
        offsets = np.searchsorted(prefix_sums(self._token_bytes[ids]), byte_offsets)
        self._known.update(
            zip(
                pieces,
                split_at_offsets(ids.tobytes(), offsets * TOKEN_ID.itemsize).to_numpy(
                    False
                ),
            )
        )

    def _tokenize(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
        )
        return ids, prefix_sums(list(map(len, encodings)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and no added token can span a split point."""
    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    if not (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and model.get("type") == "BPE"
    ):
        return False
    spans_boundary = [
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"].encode()) & set(b" " + DELIMITERS)
        for token in config["added_tokens"]
    ]
    extras = [
        splitter["add_prefix_space"],
        config.get("normalizer"),
        *map(model.get, MODEL_EXTRAS),
        *spans_boundary,
    ]
    return not any(extras) and model["vocab"].keys() >= set(ByteLevel.alphabet())


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _split_word_pieces(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space and between an ASCII letter and a delimiter.

    Return the pieces and the index of each text's first piece.
    """
    data = b"".join(texts)
    text_starts = prefix_sums(list(map(len, texts)))
    split_mask = _word_start_mask(data, text_starts)
    split_mask[1:-1] |= (
        _byte_mask(data, IS_ASCII_LETTER)[:-1] & _byte_mask(data, IS_DELIMITER)[1:]
    )
    split_mask[text_starts] = True
    offsets = np.flatnonzero(split_mask)
    return split_at_offsets(data, offsets), np.searchsorted(offsets, text_starts)


def _word_start_mask(data: bytes, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a space is followed by non-whitespace, with no boundary in between."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & _byte_mask(
        data, IS_NON_SPACE_START
    )[1:]
    is_word_start[boundaries - 1] = False
    return is_word_start


def _byte_mask(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), bool)
