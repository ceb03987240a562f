"""Encode full texts as token ids, using a tokenizer definition from the `tokenizers` library."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

_CHUNKS_PER_CALL = 256
_MAX_CACHE_BYTES = 12 << 20


class Encoder:
    """A batch encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Byte-level BPE never merges a word with the whitespace after it. For these tokenizers, texts are
    split at word ends and each distinct chunk is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 `texts` and the offsets delimiting each text's ids."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data = b"".join(texts)
        text_offsets = _compute_offsets(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(chunk_offsets) - 1, buffers
        ).dictionary_encode()
        token_ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.LargeListArray:
        """Return token ids for distinct `chunks`. Cache the first chunks seen, which include the common ones."""
        chunk_indices = (
            pc.index_in(self._known, chunks).fill_null(len(chunks)).to_numpy()
        )
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[chunk_indices] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_chunks(chunks.take(misses).to_numpy(False))]
        )
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, chunks.take(misses)]),
                ids,
            )
        return ids.take(cache_indices[:-1])

    def _encode_chunks(self, chunks: Sequence[bytes]) -> pa.LargeListArray:
        """Concatenate chunks where safe, encode them, then split the ids per chunk using token byte lengths."""
        data = b"".join(chunks)
        offsets = _compute_offsets(chunks)
        is_boundary = ~_word_end_mask(data)[offsets] | (
            np.arange(len(offsets)) % _CHUNKS_PER_CALL == 0
        )
        boundaries = offsets[is_boundary].tolist()
        ids, _ = self._encode_each(
            [data[start:stop] for start, stop in zip(boundaries, boundaries[1:])]
        )
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_each(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text.decode()], add_special_tokens=False)[0].ids, "<u4")
            for text in texts
        ]
        return np.concatenate([np.empty(0, "<u4"), *ids]), _compute_offsets(ids)


def _compute_offsets(items: Sequence) -> np.ndarray:
    return np.cumsum(np.fromiter(chain([0], map(len, items)), np.int64))


def _word_end_mask(data: bytes) -> np.ndarray:
    """Return a mask of offsets where a space or line feed follows a character known not to be whitespace."""
    codes = np.frombuffer(b"   " + data + b"x", np.uint8)
    current, prev1, prev2, prev3 = (
        codes[3 - lag : len(codes) - lag] for lag in range(4)
    )
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    follows_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    return follows_word & ((current == 0x20) | (current == 0x0A))


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(char in vocabulary for char in pre_tokenizer.alphabet())
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all("!" <= char <= "~" for token in added_tokens for char in token.content)
    )
    if not is_plain_bpe:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
