"""Batch-encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

import re
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from aerolake.llm.arrays import pack_binary_array, sizes_to_offsets, encode_utf8

# Each cached word takes about 200 bytes.
MAX_CACHED_WORDS = 1_000_000

# End of the Latin, Greek and Cyrillic Unicode blocks, whose letters never combine during normalization.
_SIMPLE_SCRIPTS_END = 0x530
_PROBE_TEXT = " It's  McCoy's CAFÉ,\tΟΔΟΣ Ёлка straße café...\r\n\ńx 3.14,e.g., (so).\x0b'll 東京 end. "


class TextEncoder:
    """Caching tokenizer wrapper that produces the same ids as the tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. Since words repeat across a corpus,
    their ids are cached, up to ``max_words`` entries. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str, max_words: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordIdCache(self._tokenizer, max_words)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT, *added_tokens])
        self.by_words = all(
            map(np.array_equal, self._encode_words(probe), self._encode_whole(probe))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null texts are treated as empty."""
        return self._encode_words(texts) if self.by_words else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids
            for text in texts
        ]
        id_lists = pa.array(ids, pa.large_list(pa.uint32()))
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _split_words(texts)
        words = words.dictionary_encode()
        encoded_words = list(
            map(
                self._words.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        _, offset_buffer, data_buffer = (
            pa.array(encoded_words, pa.large_binary()).take(words.indices).buffers()
        )
        offsets = (
            np.frombuffer(offset_buffer, np.int64, len(words) + 1)[word_offsets] // 4
        )
        return np.frombuffer(data_buffer, np.uint32, offsets[-1]), offsets


class _WordIdCache(dict):
    """Lazily populated cache that maps a UTF-8 word to its token ids, packed as 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer, max_words: int):
        super().__init__()
        self._max_words = max_words
        self._encode = tokenizer.encode
        self._tokenize = tokenizer.model.tokenize
        self._spellings = _build_normalization_map(tokenizer)
        letters = "".join(map(chr, self._spellings))
        self._is_plain = re.compile(f"[{letters}]+" if letters else "").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self._max_words:
            self.clear()
        text = word.decode()
        # Fast path: letter-only words can skip the normalizer and pre-tokenizer, which dominate tokenization time.
        if self._is_plain(text):
            ids = [
                token.id for token in self._tokenize(text.translate(self._spellings))
            ]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        self[word] = packed_ids = array("I", ids).tobytes()
        return packed_ids


def _build_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map letter code points to their normalized, pre-tokenized form, skipping letters that split a word."""
    normalized = {}
    for code in range(
        _SIMPLE_SCRIPTS_END if tokenizer.normalizer and tokenizer.pre_tokenizer else 0
    ):
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(f"a{chr(code)}a")
        )
        if (
            chr(code).isalpha()
            and len(pre_tokens) == 1
            and (match := re.fullmatch("a(.+)a", pre_tokens[0][0]))
        ):
            normalized[code] = match[1]
    return normalized


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and between a-z and a comma or period. Returns the words and per-text offsets."""
    utf8_texts = encode_utf8(texts)
    codes = np.frombuffer(b" ".join([b"", *utf8_texts, b""]), np.uint8)
    in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
    before, after = codes[:-1], codes[1:]
    is_punct_boundary = (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1] | is_punct_boundary)
    ends = np.flatnonzero(in_word[:-1] & ~in_word[1:] | is_punct_boundary)
    text_starts = sizes_to_offsets(
        np.fromiter(map(len, utf8_texts), np.int64, len(utf8_texts)) + 1
    )
    return pack_binary_array(
        codes[in_word], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, text_starts)
