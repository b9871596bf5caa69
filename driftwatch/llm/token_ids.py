"""Batch encoding of texts to token ids, using a `tokenizers` library tokenizer file."""

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from driftwatch.llm.arrays import lengths_to_offsets
from driftwatch.llm.text import SPACE, from_flat_bytes, to_flat_bytes, iter_text_chunks

# Sentence terminators, and the closing quotes and brackets that may follow them.
SENTENCE_ENDS = (".", "!", "?", "\n", "…", "。", "！", "？")
CLOSING_MARKS = "\"')]»”’"

_WORDS_PER_CALL = 256
_BYTES_PER_BATCH = 2**16
_REMEMBERED_BYTES = 40 * 2**20


class TokenEncoder:
    """Produces the same ids as the tokenizer, with no special tokens added, truncation or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab_size = self._tokenizer.get_vocab_size()
        self._described = np.zeros(vocab_size, bool)
        self._ends_sentence = np.zeros(vocab_size, bool)
        self._byte_lengths = np.zeros(vocab_size, np.int64)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))
        self._by_word = _is_plain_byte_level_bpe(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text.

        If the tokenizer never merges across word boundaries, each distinct word is encoded only
        once, which is several times faster.
        """
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = to_flat_bytes(texts)
        is_word_start = _word_start_mask(data)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_flat_bytes(data, word_offsets).dictionary_encode()
        ids = self._recall_or_encode(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that end a sentence or line. `ids` must come from `encode`."""
        return self._ends_sentence[ids]

    def _recall_or_encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, caching new words until the cache is full."""
        positions = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        if (
            self._known_words.nbytes + new_words.nbytes + ids.nbytes
            <= _REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, then split the ids per word by token byte length."""
        data, word_offsets = to_flat_bytes(words)
        is_boundary = ~_word_start_mask(data)[word_offsets]
        is_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            from_flat_bytes(data, word_offsets[is_boundary]).view(pa.large_string())
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._byte_lengths[ids]), word_offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core, and each tokenizer thread would keep its own cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        id_chunks, lengths = [np.zeros(0, np.uint32)], []
        for chunk in iter_text_chunks(texts, _BYTES_PER_BATCH):
            batch = chunk.to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lengths += map(len, encodings)
            flat_ids = itertools.chain.from_iterable(
                encoding.ids for encoding in encodings
            )
            id_chunks.append(np.fromiter(flat_ids, np.uint32))
        ids = np.concatenate(id_chunks)
        self._describe(np.unique(ids[~self._described[ids]]).tolist())
        return ids, lengths_to_offsets(np.array(lengths, np.int64))

    def _describe(self, ids: list[int]) -> None:
        decoded = self._tokenizer.decode_batch([[token] for token in ids])
        stripped = (text.rstrip(CLOSING_MARKS) for text in decoded)
        self._ends_sentence[ids] = [text.endswith(SENTENCE_ENDS) for text in stripped]
        self._byte_lengths[ids] = [
            len(self._tokenizer.id_to_token(token)) for token in ids
        ]
        self._described[ids] = True


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where each character of a token represents one byte."""
    pre_tokenizer = tokenizer.pre_tokenizer and json.loads(
        tokenizer.pre_tokenizer.__getstate__()
    )
    bpe_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        tokenizer.normalizer is None
        and pre_tokenizer is not None
        and pre_tokenizer["type"] == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(getattr(tokenizer.model, name, True) for name in bpe_options)
        and all(
            token.content.isascii()
            and not set(token.content) & set(" \n.,")
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level pre-tokenizer splits, for each offset including the end.

    A split is guaranteed at a space or newline after non-whitespace (visible ASCII, or a two-byte
    character from U+00C0 on), and at a period or comma after a letter from a to z.
    """
    is_visible = (data > SPACE) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    previous, current = data[:-1], data[1:]
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_visible[:-1] & (
        (current == SPACE) | (current == ord("\n"))
    )
    is_word_start[1:-1] |= after_letter & (
        (current == ord(".")) | (current == ord(","))
    )
    return is_word_start
