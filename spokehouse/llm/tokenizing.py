"""Tokenize text on the executors using a `tokenizers` vocabulary file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokehouse.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from spokehouse.llm.words import Words

# A cache is cleared once it exceeds this many words and token ids combined (about 60 MB).
REMEMBERED_IDS = 10_000_000

_TEXTS_PER_CALL = 16
_WORDS_PER_TEXT = 32
_DIVIDER = "\x01"

# Lowercase Latin-1 letters, and a regex for a word of them in any case plus trailing punctuation.
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD = f"^(?P<letters>[{_LETTERS}{_LETTERS.upper()}]+)(?P<marks>[[:punct:]]*)$"

# Probe text used to detect which fast paths are safe for a tokenizer.
_PROBE = f" It's  One,\ttwo\n\n3 4\r\nfive\x0b!\x0c? ÉCOLE... {_LETTERS}?! "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordEncodingCache:
    """Encodes texts word by word, caching by word hash and passing only misses to `encode_new`.

    Both `encode` and `encode_new` return concatenated token ids and the count per text or word.
    """

    def __init__(self, encode_new: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self._encode_new = encode_new
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > REMEMBERED_IDS:
            self._forget()
        words = Words.of(texts)
        word_ids, hashes, occurrences = words.distinct()
        order = np.argsort(hashes)
        starts, counts = np.empty((2, len(order)), np.int32)
        starts[order], counts[order] = self._look_up(
            hashes[order], words, occurrences[order]
        )
        counts = counts.take(word_ids)
        ids = self._ids.take(concat_ranges(starts.take(word_ids), counts))
        return ids, row_sums(counts, words.offsets, np.int64)

    def _look_up(
        self, hashes: np.ndarray, words: Words, occurrences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token offset and count, caching misses. `hashes` must be ascending."""
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == len(self._hashes)
        is_miss[~is_miss] = self._hashes[positions[~is_miss]] != hashes[~is_miss]
        uncached_words = pc.split_pattern(
            words.spelled(occurrences[is_miss]), " "
        ).values
        ids, counts = self._encode_new(uncached_words[:-1])
        starts = len(self._ids) + lengths_to_offsets(counts)[:-1]
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._starts = np.insert(self._starts, positions[is_miss], starts)
        self._counts = np.insert(self._counts, positions[is_miss], counts)
        self._ids = np.concatenate([self._ids, ids])
        positions += lengths_to_offsets(is_miss)[:-1]
        return self._starts[positions], self._counts[positions]

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self._starts, self._counts = np.empty((2, 0), np.int32)


class Encoder:
    """Encodes full texts to the same token ids as `tokenizers`, without adding special tokens.

    If the tokenizer drops whitespace, a word's ids are independent of context, so each word is
    encoded once and cached. If it is also case-insensitive and splits off punctuation, `word`,
    `Word` and `word,` share one cached stem.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        punctuated_words = [f"word{mark}" for mark in string.punctuation]
        probe = " ".join(
            [_PROBE, *punctuated_words, *added_tokens, *map(str.upper, added_tokens)]
        )
        full_text_ids, per_word_ids = (
            self.encode_each(texts)[0].tolist() for texts in ([probe], probe.split())
        )
        self.drops_white_space = full_text_ids == per_word_ids
        self._memory = WordEncodingCache(self._encode_words)
        if (
            self.drops_white_space
            and (pre_tokenizer := self._tokenizer.pre_tokenizer) is not None
        ):
            self._spelling = {
                ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _LETTERS
            }
            stem_cache = WordEncodingCache(self._encode_stems)
            normalizing_cache = WordEncodingCache(
                lambda words: stem_cache.encode(_normalize_words(words))
            )
            if normalizing_cache.encode(pa.array([probe]))[0].tolist() == full_text_ids:
                self._memory = normalizing_cache

    def encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode directly with `tokenizers`, returning concatenated ids and the count per text."""
        ids, counts = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            counts.extend(map(len, batch_ids))
        return np.concatenate(ids), np.array(counts, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and the count per text, including an `end_id` after each."""
        if self.drops_white_space:
            ids, counts = self._memory.encode(texts)
        else:
            ids, counts = self.encode_each(texts.fill_null("").to_pylist())
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `_encode_words`, but pass letter-only words directly to the model as pre-tokens."""
        is_pre_token = np.array(pc.match_substring_regex(stems, f"^[{_LETTERS}]+$"))
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for stem in stems.filter(is_pre_token).to_numpy(zero_copy_only=False):
            for token in tokenize(stem.translate(self._spelling)):
                ids.append(token.id)
            offsets.append(len(ids))
        counts = np.empty(len(stems), np.int64)
        fallback_ids, counts[~is_pre_token] = self._encode_words(
            stems.filter(~is_pre_token)
        )
        counts[is_pre_token] = np.diff(offsets)
        merged_ids = np.empty(counts.sum(), "<u4")
        from_model = np.repeat(is_pre_token, counts)
        merged_ids[from_model], merged_ids[~from_model] = ids, fallback_ids
        return merged_ids, counts

    def _encode_words(self, word_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode_each`, but join words with a delimiter to reduce per-text overhead."""
        words = word_array.to_numpy(zero_copy_only=False).tolist()
        joined_texts = [
            f" {_DIVIDER} ".join([*words[start : start + _WORDS_PER_TEXT], ""])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        ids, _ = self.encode_each(joined_texts)
        delimiter_positions = np.flatnonzero(
            np.isin(ids, self.encode_each([_DIVIDER])[0])
        )
        if len(delimiter_positions) != len(words):
            return self.encode_each(words)
        return (
            np.delete(ids, delimiter_positions),
            np.diff(delimiter_positions, prepend=-1) - 1,
        )


class BroadcastTokenizer:
    """Reads a vocabulary file once and broadcasts it, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def definition(self) -> str:
        """The tokenizer definition as a JSON string."""
        return self._shared.value["definition"]

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached on the broadcast value for reuse across tasks."""
        process_cache = self._shared.value
        if "encoder" not in process_cache:
            # Disable tokenizer parallelism by default, as Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            process_cache["encoder"] = Encoder(self.definition)
        return process_cache["encoder"]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off their trailing punctuation, leaving others unchanged."""
    letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
    return pc.coalesce(
        pc.binary_join_element_wise(pc.utf8_lower(letters), punctuation, " "), words
    )
