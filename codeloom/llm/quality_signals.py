"""Inputs to the quality classifier: heuristic labelling function votes and hashed features.

Both are based on word shape rather than meaning, so they need no word lists and do not
penalise documents in low-resource languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from codeloom.llm.arrays import row_numbers, row_sums, mix64
from codeloom.llm.texts import split_words

GOOD, BAD, ABSTAIN = 1, -1, 0

# Metric name -> (kind of low-quality text detected, maximum value for GOOD, minimum value for BAD).
# A function abstains between its two thresholds. The functions overlap intentionally, because
# the label model estimates their accuracy from their agreement.
LABELLING_FUNCTIONS = {
    "symbol_characters": ("noise", 0.01, 0.05),
    "mark_characters": ("noise", 0.08, 0.20),
    "irregular_words": ("noise", 0.10, 0.20),
    "words_ending_in_several_marks": ("noise", 0.05, 0.25),
    "capital_letters": ("shouting", 0.15, 0.40),
    "shouted_words": ("shouting", 0.10, 0.30),
    "stuttered_words": ("repetition", 0.05, 0.25),
    "echoed_words": ("repetition", 0.12, 0.30),
    "repeated_word_pairs": ("repetition", 0.30, 0.80),
    "repeated_word_triples": ("repetition", 0.20, 0.85),
    "words_of_marks_only": ("keywords", 0.05, 0.15),
    "long_words": ("keywords", 0.80, 0.90),
    "unpunctuated_words": ("keywords", 0.97, 0.995),
}
KINDS, _GOOD_UP_TO, _BAD_FROM = zip(*LABELLING_FUNCTIONS.values())
# The long-word and unpunctuated-word ratios are uninformative below this word count.
MIN_WORDS_FOR_STYLE = 30
# Additive smoothing: count this many extra neutral words per text, so one outlier word cannot get a short text flagged.
SMOOTHING_PSEUDOCOUNT = 8
_CHARACTERS_PER_WORD = 5

_CLAUSE_TERMINATORS = list(".,;:!?…。，、；：！？،؛؟।")
_PUNCTUATION = [*_CLAUSE_TERMINATORS, *"'\"()-–—‘’“”„«»¿¡"]
_SYMBOLS = list("#$%&*+<=>@[\\]^_`{|}~•·►■★�")


class WordForms:
    """Word shape and repetition statistics for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        characters, offsets = words.characters()
        is_letter = np.strings.isalpha(characters)
        is_symbol = _is_one_of(characters, _SYMBOLS)
        is_mark = is_symbol | _is_one_of(characters, _PUNCTUATION)
        last_char_indices = offsets[1:] - 2
        self._codes = words.codes
        self._offsets = words.offsets
        self._texts = row_numbers(words.offsets)
        self._length = np.diff(offsets) - 1
        (
            self._letters,
            self._symbols,
            self._marks,
            self._digits,
            self._capitals,
            self._small,
        ) = (
            row_sums(mask, offsets)
            for mask in (
                is_letter,
                is_symbol,
                is_mark,
                np.strings.isdigit(characters),
                np.strings.isupper(characters),
                np.strings.islower(characters),
            )
        )
        self._ends_clause = _is_one_of(
            characters[last_char_indices], _CLAUSE_TERMINATORS
        )
        self._ends_in_marks = (
            is_mark[last_char_indices] & is_mark[last_char_indices - 1]
        )
        self._is_shouted = (self._capitals > 1) & (self._small == 0)
        word_hashes = mix64((self._texts << 32 | self._codes).view(np.uint64))
        bigram_hashes = mix64(word_hashes) + np.roll(word_hashes, 1)
        self._places = np.arange(len(word_hashes)) - self._offsets[self._texts]
        lag_matches = [
            (word_hashes == np.roll(word_hashes, lag)) & (self._places >= lag)
            for lag in (1, 2, 3)
        ]
        self._stutters = lag_matches[0]
        self._echoes = np.logical_or.reduce(lag_matches)
        self._repeats_pair = self._seen_before(bigram_hashes, 2)
        self._triples = mix64(bigram_hashes) + np.roll(word_hashes, 2)

    def has_letters(self) -> np.ndarray:
        """Return whether each text contains at least one letter."""
        return self._total(self._letters) > 0

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        metrics = self._measures()
        values = np.column_stack([metrics[name] for name in LABELLING_FUNCTIONS])
        return np.select(
            [values <= _GOOD_UP_TO, values >= _BAD_FROM], [GOOD, BAD], ABSTAIN
        ).astype(np.int8)

    def features(self, dimensions: int) -> np.ndarray:
        """Return a hashed feature vector per text: the relative frequencies of word shape unigrams and bigrams."""
        shape_flags = (
            self._letters > 0,
            self._symbols > 0,
            self._digits > 0,
            self._is_shouted,
            self._ends_clause,
            self._ends_in_marks,
            self._length > 3,
        )
        shapes = sum(
            flag.astype(np.uint64) << np.uint64(bit)
            for bit, flag in enumerate(shape_flags, 3)
        )[self._codes]
        shapes |= (self._stutters << 2 | self._repeats_pair << 1 | 1).astype(np.uint64)
        previous_shapes = np.roll(shapes, 1)
        previous_shapes[self._offsets[:-1][np.diff(self._offsets) > 0]] = 0
        counts = np.zeros((len(self._offsets) - 1) * dimensions)
        for feature in (shapes, previous_shapes << np.uint64(16) | shapes):
            buckets = (mix64(feature) >> np.uint64(32)).view(
                np.int64
            ) * dimensions >> 32
            counts += np.bincount(
                self._texts * dimensions + buckets, minlength=len(counts)
            )
        counts = counts.reshape(-1, dimensions)
        counts[:, 0] += 2 * SMOOTHING_PSEUDOCOUNT
        return (
            counts / (np.diff(self._offsets) + SMOOTHING_PSEUDOCOUNT)[:, None]
        ).astype(np.float32)

    def _measures(self) -> dict[str, np.ndarray]:
        """Compute each metric per text as a ratio between 0 and 1, or NaN where it does not apply."""
        word_counts = np.diff(self._offsets)
        alpha_word_counts = self._total(self._letters > 0)
        smoothed_words = word_counts + SMOOTHING_PSEUDOCOUNT
        char_pseudocount = SMOOTHING_PSEUDOCOUNT * _CHARACTERS_PER_WORD
        smoothed_chars = self._total(self._length) + char_pseudocount
        smoothed_letters = self._total(self._letters) + char_pseudocount
        # Skip style metrics for caseless scripts, which tend to lack spaces or short words.
        style_applies = (word_counts >= MIN_WORDS_FOR_STYLE) & (
            2 * self._total(self._capitals + self._small) > smoothed_letters
        )
        ratios = {
            "symbol_characters": (self._total(self._symbols), smoothed_chars),
            "mark_characters": (self._total(self._marks), smoothed_chars),
            "irregular_words": (
                self._total((self._symbols + self._marks > 1) & (self._digits == 0)),
                smoothed_words,
            ),
            "words_of_marks_only": (
                self._total(self._marks == self._length),
                smoothed_words,
            ),
            "words_ending_in_several_marks": (
                self._total(self._ends_in_marks),
                smoothed_words,
            ),
            "capital_letters": (self._total(self._capitals), smoothed_letters),
            "shouted_words": (self._total(self._is_shouted), smoothed_words),
            "stuttered_words": (
                row_sums(self._stutters, self._offsets),
                smoothed_words,
            ),
            "echoed_words": (row_sums(self._echoes, self._offsets), smoothed_words),
            "repeated_word_pairs": (
                row_sums(self._repeats_pair, self._offsets),
                smoothed_words,
            ),
            "repeated_word_triples": (
                row_sums(self._seen_before(self._triples, 3), self._offsets),
                smoothed_words,
            ),
            "long_words": (
                self._total(self._letters > 3),
                alpha_word_counts * style_applies,
            ),
            "unpunctuated_words": (
                word_counts - self._total(self._ends_clause),
                word_counts * style_applies,
            ),
        }
        return {
            name: count / np.where(total > 0, total, np.nan)
            for name, (count, total) in ratios.items()
        }

    def _total(self, per_distinct_word: np.ndarray) -> np.ndarray:
        return row_sums(per_distinct_word[self._codes], self._offsets)

    def _seen_before(self, ngram_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return whether the n-gram ending at each word occurred earlier in the same text."""
        valid_indices = np.flatnonzero(self._places >= ngram_size - 1)
        ngram_codes = (
            pa.array(ngram_hashes[valid_indices]).dictionary_encode().indices.to_numpy()
        )
        is_repeat = np.zeros(len(ngram_hashes), bool)
        is_repeat[valid_indices[1:]] = (
            ngram_codes[1:] <= np.maximum.accumulate(ngram_codes)[:-1]
        )
        return is_repeat


def _is_one_of(characters: np.ndarray, charset: list[str]) -> np.ndarray:
    lookup_table = np.zeros(max(map(ord, charset)) + 2, bool)
    lookup_table[[ord(char) for char in charset]] = True
    return lookup_table.take(characters.view(np.uint32), mode="clip")
