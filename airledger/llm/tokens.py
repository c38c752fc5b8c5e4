"""Encode text with a Hugging Face tokenizer, caching each distinct word's token IDs per worker."""

import os
import string
from array import array
from collections.abc import Callable
from dataclasses import astuple, dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Use larger chunks than usual because each chunk requires a full scan of the cache.
ENCODE_BYTES = 4 * 2**20
CACHE_BYTES = 64 * 2**20

_CACHE_MISS_BATCH_SIZE = 4096
_CACHE_CHUNK_PARTS = 2**16

_SPACES = string.whitespace.encode()
_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.replace("'", "").encode()
# Lead bytes of the multi-byte UTF-8 sequences that can encode whitespace.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# If splitting this text at word boundaries changes its token IDs, splitting is disabled.
_PROBE_TEXT = "It's  a probe,\n\n of 12 345 cuts;\tdon't \u00a0 merge\r\n"
_PROBE_TEXT += "Été 世界 e\u0301 \u0301x !? . \n"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized `tokenizers` tokenizer and the EOS token ID appended to each document.

    If `specials_as_text` is set, special tokens appearing in the input are encoded as plain text.
    """

    definition: str
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        filename: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> "Vocabulary":
        """Load `filename` from `folder` (default `$TOKENIZER_DIR`). Tasks don't need the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)


def _build_split_tables(added_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for whether text may be split before or between each pair of bytes."""
    split_before, split_between = np.zeros((2, 256, 256), bool)
    split_before[list(_SPACES), ord(" ") + 1 :] = True
    split_before[
        :, [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
    ] = False
    split_between[np.ix_(list(_LETTERS), list(_PUNCTUATION))] = True
    for token in added_tokens:
        for pair in pairwise(token):
            split_before[pair] = split_between[pair] = False
        split_before[token[-1]] = False
    return split_before.ravel(), split_between.ravel()


def _append_chunk(cached: pa.ChunkedArray, new_chunk: pa.Array) -> pa.ChunkedArray:
    """Append `new_chunk` to `cached`, copying at most a small final chunk of the existing cache."""
    chunks = cached.chunks
    if chunks and len(chunks[-1]) < _CACHE_CHUNK_PARTS:
        new_chunk = pa.concat_arrays([chunks.pop(), new_chunk])
    return pa.chunked_array([*chunks, new_chunk])


class CachingEncoder:
    """A caching tokenizer that produces the same token IDs as encoding each text in full.

    Common tokenizers never merge across the space before a word or the punctuation after it. Texts
    are split at those boundaries, and only cache misses go to the much slower tokenizer.
    """

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self._end = np.array([vocabulary.end_id], ID_TYPE).tobytes()
        self._parts = pa.chunked_array([], pa.large_string())
        self._part_ids = pa.chunked_array([], pa.large_binary())
        self._reused = np.zeros(0, bool)
        self.largest_id = max(self._tokenizer.get_vocab_size() - 1, vocabulary.end_id)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._before_word, self._after_word = _build_split_tables(
            [token.encode() for token in added_tokens]
        )
        probe = pa.array([_PROBE_TEXT])
        if self.encode(probe) != [self._ids(probe)[0].as_py() + self._end]:
            self._before_word[:] = self._after_word[:] = False

    def _ids(self, texts: pa.Array) -> pa.Array:
        """Encode each text with the underlying tokenizer, bypassing the cache."""
        ids, offsets = array("I"), array("q", [0])
        for start in range(0, len(texts), _CACHE_MISS_BATCH_SIZE):
            batch = (
                texts[start : start + _CACHE_MISS_BATCH_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        buffers = map(
            pa.py_buffer, (np.array(offsets) * ID_TYPE.itemsize, np.array(ids, ID_TYPE))
        )
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers])

    def _cached_ids(self, parts: pa.Array) -> pa.Array:
        """Return the token IDs for distinct `parts`, encoding only the cache misses."""
        match_indices = pc.index_in(self._parts, value_set=parts)
        is_hit = match_indices.is_valid()
        hits = match_indices.drop_null().to_numpy()
        positions = np.full(len(parts), -1)
        positions[hits] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(hits) + np.arange(len(misses))
        new_ids = self._ids(new_parts := parts.take(misses))
        ids = pa.concat_arrays([*self._part_ids.filter(is_hit).chunks, new_ids]).take(
            positions
        )

        self._reused = np.append(
            self._reused | is_hit.to_numpy(), np.zeros(len(misses), bool)
        )
        self._parts = _append_chunk(self._parts, new_parts)
        self._part_ids = _append_chunk(self._part_ids, new_ids)
        if self._parts.nbytes + self._part_ids.nbytes > CACHE_BYTES:
            # Second-chance eviction: keep reused entries, which need another hit to survive again.
            self._parts = self._parts.filter(self._reused)
            self._part_ids = self._part_ids.filter(self._reused)
            self._reused = np.zeros(len(self._parts), bool)
        return ids

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return the parts along with the index of each text's first part."""
        texts = texts.cast(pa.large_string())
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        is_split = np.zeros(len(content) + 1, bool)
        byte_pairs = content[:-1].astype(np.uint16) << 8 | content[1:]
        is_split[: len(byte_pairs)] = self._before_word[byte_pairs]
        is_split[bounds - 1] = False
        is_split[1 : len(byte_pairs) + 1] |= self._after_word[byte_pairs]
        is_split[bounds] = True
        split_offsets = np.flatnonzero(is_split)
        buffers = pa.py_buffer(split_offsets), pa.py_buffer(content)
        parts = pa.LargeStringArray.from_buffers(len(split_offsets) - 1, *buffers)
        return parts, np.searchsorted(split_offsets, bounds)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as little-endian uint32 token IDs, ending with the EOS token."""
        parts, part_offsets = self._cut(texts)
        dict_encoded = parts.dictionary_encode()
        ids = self._cached_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        _, offsets, content = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[part_offsets].tolist()
        content = content.to_pybytes()
        return [content[start:end] + self._end for start, end in pairwise(bounds)]


def make_encoder_provider(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], CachingEncoder]:
    """Return a function that lazily creates one encoder per worker, reusing its cache across tasks.

    The encoder is stored in the broadcast value, so Spark releases it after the job finishes.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": astuple(vocabulary)})

    def get_encoder() -> CachingEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                Vocabulary(*broadcast.value["vocabulary"])
            )
        return broadcast.value["encoder"]

    return get_encoder
