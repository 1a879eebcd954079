"""Worker-side tokenizer that encodes batches of chunks, repairs chunk boundaries and decodes token ids."""

import math
import os
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, filterfalse, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from slotcast.llm.arrays import unflatten_bytes, flatten_bytes, lengths_to_offsets

# Limits for the per-worker token id cache: maximum number of words and maximum word length.
MEMO_WORDS, MEMO_WORD_BYTES = 600_000, 32
# Minimum bytes re-encoded on each side of a chunk boundary in the first repair attempt.
INITIAL_CONTEXT_BYTES = 12

# Independent words are encoded in batches of this size, concatenated into one text with this rare separator.
_WORDS_PER_CALL, _SEPARATOR = 250, b" ^"
# A word starts with a space or line feed after a character that is not whitespace in any script, or with a period
# or comma after an ASCII letter.
_WORD_START = re.compile(
    rb"[ \n](?:(?<=[!-~].)|(?<=[\xc3-\xdf]..))|[.,](?<=[A-Za-z].)", re.DOTALL
)
# Matches words whose boundaries are unchanged when placed between two separators.
_SEPARABLE = re.compile(rb"[ \n][^^]*+(?:(?<=[!-~])|(?<=[\xc3-\xdf].))", re.DOTALL)
# Sample text for checking whether a tokenizer encodes words independently.
_PROBE = "It's a  test, e.g.'s 12 34 . \n (Ünï é \N{COMBINING ACUTE ACCENT}x).\n\nΟΣ Σ\nx,y...\t z  ".encode()


class _Patch(NamedTuple):
    """Replacement `ids` for a chunk boundary, with the byte counts of packed ids to replace `before` and `after` it."""

    before: int
    ids: bytes
    after: int


class Codec:
    """Tokenizer wrapper that uses UTF-8 texts and ids packed as `id_type` bytes for cheap slicing and comparison."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._memo: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self._tokens) <= 1 << 16 else "<u4")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text independently into packed token ids."""
        return (
            self._encode_by_word(texts)
            if self._words_are_independent
            else self._encode_whole(texts)
        )

    def join(
        self, chunked: Sequence[Sequence[bytes]], encoded: Sequence[Sequence[bytes]]
    ) -> list[bytes]:
        """Merge per-chunk token ids into the ids of each full text.

        Words around each chunk boundary are re-encoded in a window that doubles until the ids at its edges match both
        chunks. If a window would reach the next boundary, the full text is re-encoded without chunking.
        """
        pending = [
            (text_idx, k)
            for text_idx, chunks in enumerate(chunked)
            for k in range(len(chunks) - 1)
        ]
        patches, unrepaired, context_bytes = {}, set(), INITIAL_CONTEXT_BYTES
        while pending:
            windows = {
                (text_idx, k): _boundary_window(
                    *chunked[text_idx][k : k + 2], context_bytes
                )
                for text_idx, k in pending
            }
            unrepaired.update(
                text_idx for (text_idx, _), window in windows.items() if window is None
            )
            windows = {
                boundary: window
                for boundary, window in windows.items()
                if boundary[0] not in unrepaired
            }
            ids = self.encode(
                [
                    part
                    for tail, head in windows.values()
                    for part in (tail, tail + head, head)
                ]
            )
            for (text_idx, k), tail, combined, head in zip(
                windows, ids[0::3], ids[1::3], ids[2::3]
            ):
                if self._agree(*encoded[text_idx][k : k + 2], tail, combined, head):
                    patches[text_idx, k] = _Patch(len(tail), combined, len(head))
            pending, context_bytes = [
                boundary for boundary in windows if boundary not in patches
            ], 2 * context_bytes
        fallback_ids = dict(
            zip(
                unrepaired,
                self.encode([b"".join(chunked[text_idx]) for text_idx in unrepaired]),
            )
        )
        return [
            (
                fallback_ids[i]
                if i in fallback_ids
                else _apply_patches(
                    parts, [patches[i, k] for k in range(len(parts) - 1)]
                )
            )
            for i, parts in enumerate(encoded)
        ]

    def unpack(self, encoded: Sequence[bytes]) -> pa.ListArray:
        offsets = lengths_to_offsets(
            [len(ids) // self.id_type.itemsize for ids in encoded]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), self.id_type).astype(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids into text, keeping special tokens. Null and unknown ids are skipped."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        if self.tokenizer.decoder is None and not tokens.null_count:
            # Without a decoder, decoding just joins the tokens with spaces.
            offsets = lengths_to_offsets(
                ids.value_lengths().fill_null(0).to_numpy()
            ).astype(np.int32)
            return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        valid_ids = [
            [token for token in row or [] if token is not None and token >= 0]
            for row in ids.to_pylist()
        ]
        return pa.array(
            self.tokenizer.decode_batch(valid_ids, skip_special_tokens=False),
            pa.string(),
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

    @cached_property
    def _words_are_independent(self) -> bool:
        """Whether the tokenizer splits at word boundaries, making a word's ids independent of its context."""
        tokenizer = self.tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or any(map(_spans_words, added_tokens)):
            return False

        def pre_tokenize(text: bytes) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text.decode())
                if tokenizer.normalizer
                else text.decode()
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        offsets = [
            0,
            *(match.start() for match in _WORD_START.finditer(_PROBE)),
            len(_PROBE),
        ]
        return pre_tokenize(_PROBE) == [
            piece
            for start, end in pairwise(offsets)
            for piece in pre_tokenize(_PROBE[start:end])
        ]

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), 1024):
            batch = [
                text.decode(errors="replace") for text in texts[start : start + 1024]
            ]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [
                np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
            ]
        return encoded

    def _encode_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        data, offsets = flatten_bytes(pa.array(texts, pa.large_binary()))
        is_start = _word_starts(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = unflatten_bytes(data, starts).dictionary_encode()
        ids_by_word = self._remembered(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = flatten_bytes(ids_by_word.take(words.indices))
        return unflatten_bytes(
            ids, id_offsets[np.searchsorted(starts, offsets)]
        ).to_pylist()

    def _remembered(self, words: Sequence[bytes]) -> pa.Array:
        if len(self._memo) > MEMO_WORDS:
            # Evict the newest cache entries, since the words seen first tend to be the most frequent.
            self._memo = dict(islice(self._memo.items(), 2 * MEMO_WORDS // 3))
        cache_misses = list(filterfalse(self._memo.__contains__, words))
        separable = list(filter(_SEPARABLE.fullmatch, cache_misses))
        self._memo.update(zip(separable, self._encode_separable(separable)))
        non_separable = list(filterfalse(self._memo.__contains__, cache_misses))
        self._memo.update(zip(non_separable, self._encode_whole(non_separable)))
        encoded = pa.array(list(map(self._memo.get, words)), pa.large_binary())
        for word in [word for word in cache_misses if len(word) > MEMO_WORD_BYTES]:
            del self._memo[word]
        return encoded

    def _encode_separable(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode delimited batches of words to reduce calls, falling back to `_encode_whole` on separator collisions."""
        (separator,), encoded = self._encode_whole([_SEPARATOR]), []
        for batch in batched(words, _WORDS_PER_CALL):
            parts = (
                self._encode_whole([_SEPARATOR.join(batch)])[0].split(separator)
                if separator
                else []
            )
            is_aligned = (
                len(parts) == len(batch)
                and math.gcd(*map(len, parts)) % self.id_type.itemsize == 0
            )
            encoded += parts if is_aligned else self._encode_whole(batch)
        return encoded

    def _agree(
        self, left: bytes, right: bytes, tail: bytes, combined: bytes, head: bytes
    ) -> bool:
        """Check that each window half matches its chunk's ids and that combining them preserves the outermost ids."""
        id_size = self.id_type.itemsize
        edges_match = (
            bool(tail and head)
            and combined[:id_size] == tail[:id_size]
            and combined[-id_size:] == head[-id_size:]
        )
        return edges_match and left.endswith(tail) and right.startswith(head)


def _spans_words(token: AddedToken) -> bool:
    return token.rstrip or any(character in token.content for character in " \n.,")


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of `_WORD_START` matches for every byte offset, including the end offset."""
    padded = np.concatenate([np.zeros(2, np.uint8), data, np.zeros(1, np.uint8)])
    prev2 = padded[:-2]
    prev = padded[1:-1]
    current = padded[2:]
    after_non_space = (prev >= ord("!")) & (prev <= ord("~")) | (prev2 >= 0xC3) & (
        prev2 <= 0xDF
    )
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_space, is_punctuation = (
        (current == a) | (current == b) for a, b in [b" \n", b".,"]
    )
    return is_space & after_non_space | is_punctuation & after_letter


def _boundary_window(
    left: bytes, right: bytes, context_bytes: int
) -> tuple[bytes, bytes] | None:
    """Return whole words covering `context_bytes` on each side of a boundary, or None if they exceed half a chunk."""
    start = max(len(left) - context_bytes, 0)
    while (
        start := left.rfind(b" ", len(left) // 2, start)
    ) >= 0 and not _WORD_START.match(left, start):
        pass
    end_match = _WORD_START.search(right, context_bytes, len(right) // 2)
    return (
        (left[start:], right[: end_match.start()]) if start >= 0 and end_match else None
    )


def _apply_patches(encoded_chunks: Sequence[bytes], patches: Sequence[_Patch]) -> bytes:
    empty_patch = _Patch(0, b"", 0)
    return b"".join(
        ids[prev_patch.after : len(ids) - next_patch.before] + next_patch.ids
        for ids, (prev_patch, next_patch) in zip(
            encoded_chunks, pairwise([empty_patch, *patches, empty_patch])
        )
    )
