"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from wireloom.llm.arrays import (
    sizes_to_offsets,
    slice_strings,
    distinct,
    expand_group_indices,
)

_WORDS_PER_CALL = 256
# Matching words can be concatenated because the tokenizer splits them at the same boundaries.
_SAFE_TO_CONCAT_PATTERN = r"(?s)^[ \n].*[^\pC\pZ]$"


class BatchTokenizer:
    """Batch encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges a visible character with the whitespace after it. For these
    tokenizers, texts are split into words at those boundaries and each distinct word is encoded
    once. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)

    def encode(
        self, batches: Sequence[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flattened token ids and per-text token counts for each batch.

        Words are deduplicated across batches, so passing many batches at once is more efficient.
        """
        if self._token_bytes is None:
            yield from (self._encode_whole(texts.to_pylist()) for texts in batches)
            return
        unique_words, word_indices, text_offsets = _dictionary_encode_words(batches)
        ids, starts, counts = self._encode_words(unique_words)
        for indices, offsets in zip(word_indices, text_offsets, strict=True):
            word_pos, token_pos = expand_group_indices(counts[indices])
            yield ids[starts[indices][word_pos] + token_pos], np.diff(
                sizes_to_offsets(counts[indices])[offsets]
            )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened token ids, plus each word's start offset and token count."""
        can_concat = pc.match_substring_regex(words, _SAFE_TO_CONCAT_PATTERN).to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~can_concat, kind="stable")
        num_concat = can_concat.sum()
        ordered_words = words.take(order).cast(pa.string())
        chunk_offsets = [
            *range(0, num_concat, _WORDS_PER_CALL),
            *range(num_concat, len(words) + 1),
        ]
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(chunk_offsets, ordered_words), ""
        )
        ids, _ = self._encode_whole(texts.to_pylist())
        byte_offsets = sizes_to_offsets(pc.binary_length(ordered_words).to_numpy())
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        inverse_order = np.argsort(order)
        return ids, token_offsets[inverse_order], np.diff(token_offsets)[inverse_order]

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode one text per call so the library doesn't spawn threads that compete with Spark."""
        encode = self._tokenizer.encode_batch_fast
        encodings = (encode([text], add_special_tokens=False) for text in texts)
        ids = [np.array(encoding.ids, np.uint32) for (encoding,) in encodings]
        token_counts = np.array([len(text_ids) for text_ids in ids], np.int64)
        return np.concatenate([np.zeros(0, np.uint32), *ids]), token_counts


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None unless this is plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(symbol in vocabulary for symbol in pre_tokenizer.alphabet())
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(
            token.lstrip or token.rstrip or any(map(str.isspace, token.content))
            for token in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


def _dictionary_encode_words(
    batches: Sequence[pa.Array],
) -> tuple[pa.Array, list, tuple]:
    """Return the distinct words, plus each batch's dictionary indices and per-text word offsets."""
    words, text_offsets = zip(*map(_split_into_words, batches), strict=True)
    # Append a dummy word so the dictionary exists even if all texts are empty.
    encoded_chunks = (
        pa.chunked_array([*words, [" "]], pa.large_string()).dictionary_encode().chunks
    )
    word_indices = np.concatenate([chunk.indices for chunk in encoded_chunks])
    batch_ends = np.cumsum([len(batch_words) for batch_words in words])
    return (
        encoded_chunks[-1].dictionary,
        np.split(word_indices, batch_ends)[:-1],
        text_offsets,
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading whitespace, and each text's offset into those words."""
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    raw = b"".join(text_bytes)
    text_offsets = sizes_to_offsets([len(text) for text in text_bytes])
    data = np.frombuffer(bytes(3) + raw, np.uint8)
    space_pos = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    # In UTF-8, non-ASCII whitespace always has the lead byte C2, E1, E2 or E3.
    prev1 = data[space_pos - 1]
    prev2 = data[space_pos - 2]
    prev3 = data[space_pos - 3]
    is_ambiguous = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | np.isin(prev3, (0xE1, 0xE2, 0xE3))
    )
    word_offsets = distinct(
        np.concatenate([space_pos[~is_ambiguous] - 3, text_offsets])
    )
    return slice_strings(raw, word_offsets), np.searchsorted(word_offsets, text_offsets)
