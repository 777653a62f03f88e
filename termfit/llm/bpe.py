"""Column functions for byte-level BPE encoding and decoding. No shuffle is required.

Token ids match the ``tokenizers`` library with ``add_special_tokens=False``, no truncation and no
padding. Each row is processed independently and in full. Null text is treated as empty, invalid
UTF-8 is replaced with U+FFFD, and special token strings are encoded as their token ids.
"""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from termfit.errors import InvalidSettingsError
from termfit.llm.bpe_merges import MergeTable
from termfit.llm.pretokenize import WordSplitter
from termfit.llm.ragged import Ragged, chunk_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each distinct word is merged once per chunk.
_CHUNK_BYTES = 2 * 2**20


class Tokenizer:
    """A byte-level BPE tokenizer, loaded on the driver and serialized in task closures."""

    def __init__(self, path: str | None = None):
        """Load a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        config = _read_tokenizer_config(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, token)) for token, i in vocabulary.items()
        }
        id_to_bytes |= {i: content for content, i in special_tokens.items()}

        self._merges = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._special = special_tokens
        self._splitter = WordSplitter(special_tokens)
        # The extra last entry is an empty fallback for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield token ids for each chunk of texts. The texts must be valid UTF-8."""
        for row_slice in chunk_slices(texts, _CHUNK_BYTES):
            chunk = Ragged.of_texts(texts[row_slice])
            word_offsets = self._splitter.cuts(chunk)
            words = pc.dictionary_encode(Ragged(chunk.values, word_offsets).as_binary())
            ids = self._encode_words(words.dictionary).take(words.indices.to_numpy())
            yield Ragged(
                ids.values, ids.offsets[np.searchsorted(word_offsets, chunk.offsets)]
            )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to a string."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        )
        tokens = Ragged.of_texts(self._spellings.take(lookup_ids))
        texts = (
            Ragged(tokens.values, tokens.offsets[ids.offsets]).as_binary().to_pylist()
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, unique_words: pa.Array) -> Ragged:
        words = Ragged.of_texts(unique_words)
        tokens = words.with_values(self._byte_ids[words.values])
        for content, token_id in self._special.items():
            if (word_idx := pc.index(unique_words, content).as_py()) >= 0:
                tokens[word_idx][:] = [token_id] + [-1] * (len(content) - 1)
                tokens = tokens.where(tokens.values >= 0)
        return self._merges.merge(tokens)


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode a text column as an array of integer token ids."""

    @arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([ids.as_lists() for ids in tokenizer.encode(texts)])

    return bpe_encode(make_valid_utf8(text))


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode an array column of token ids to text, including special tokens.

    A null array is treated as empty. Null and unknown ids are skipped, and an incomplete UTF-8
    sequence is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return tokenizer.decode(
            Ragged.of_sizes(id_lists.flatten().fill_null(-1).to_numpy(), sizes)
        )

    return bpe_decode(ids)


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode and decode in one pass, for writing and auditing token files.

    Returns a struct of ``ids`` (packed little-endian uint32) and the ``decoded`` text.
    """

    @arrow_udf("struct<ids: binary, decoded: string>")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        fields = (
            [ids.as_binary().cast(pa.binary()), tokenizer.decode(ids)]
            for ids in tokenizer.encode(texts)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(f, ["ids", "decoded"]) for f in fields]
        )

    return bpe_round_trip(make_valid_utf8(text))


def _read_tokenizer_config(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise InvalidSettingsError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


def _byte_level_alphabet() -> list[str]:
    """Return the character that represents each byte in vocabulary files.

    Printable non-space bytes map to themselves, and the rest to code points starting at U+0100.
    """
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]
