"""Lexicon and regex labelling functions (voters) for toxicity. Individual voters may be noisy."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trastienda.llm.arrays import WordSpans, hash_spans, factorize, sorted_distinct

# Common abusive words, by category and language. Additional lexicons are learned from labelled documents.
LEXICONS = {
    "insults": "bastard clown cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "despicable disgusting filth garbage pathetic repulsive scum trash vermin vile worthless",
    "profanity": "asshole bitch bullshit crap fuck fucking shit",
    "spanish": "asqueroso basura cabrón escoria estúpida estúpido idiota imbécil mierda pendejo",
    "french": "abruti connard connasse crétin imbécile merde ordure salaud",
    "german": "abschaum arschloch depp drecksau dummkopf scheiße trottel vollidiot",
}

# Abusive phrases, as RE2 patterns matched against the lowercased text.
PATTERNS = {
    "name_calling": r"you(?:'re| are) (?:such |so |just )?(?:an? )?(?:disgrace|failure|joke|nothing|ugly|useless)",
    "threat": r"(?:i will|i'll|gonna) (?:kill|hurt|beat|destroy) you|kill yourself|hope you die",
    "dismissal": r"shut (?:up|your mouth)|go to hell|nobody (?:likes|wants) you|i hate you",
    "masked_swearing": r"f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole",
}

# Minimum lift for each tier of learned lexicon: how many times more likely a term must be in toxic documents.
LIFTS = {"likely": 10, "sure": 25}

_STEM_LENGTHS = (4, 5, 6, 7)
_DENSITY_THRESHOLD = 0.005

Numbers = TypeVar("Numbers")


class Terms:
    """Hashed terms for a batch of texts: each lowercased word, plus its four- to seven-byte prefixes as stems."""

    def __init__(self, texts: pa.Array) -> None:
        self.lowered = pc.utf8_lower(texts)
        words = WordSpans(self.lowered, _is_word_byte)
        hashes = words.hashes()
        self.n_words = words.counts
        self.rows = words.rows()
        self._numbers = factorize(hashes)

        unique_indices = np.empty(self._numbers.max(initial=-1) + 1, np.intp)
        unique_indices[self._numbers] = np.arange(len(words))
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        self._table = np.zeros((len(unique_indices), 1 + len(_STEM_LENGTHS)), np.int64)
        self._table[:, 0] = hashes[unique_indices].view(np.int64)
        for column, n_bytes in enumerate(_STEM_LENGTHS, 1):
            has_stem = ends - starts >= n_bytes
            self._table[has_stem, column] = ~hash_spans(
                words.data, starts[has_stem], starts[has_stem] + n_bytes
            ).view(np.int64)

    def whole_words(self) -> np.ndarray:
        return self._table[:, 0].copy()

    def per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct terms, and the row and term indices of each distinct (text, term) pair."""
        terms, term_indices = np.unique(self._table, return_inverse=True)
        row_word_pairs = sorted_distinct(self.rows << 32 | self._numbers)
        row_term_pairs = (row_word_pairs >> 32 << 32)[:, None] | term_indices.reshape(
            self._table.shape
        )[row_word_pairs & 0xFFFFFFFF]
        row_term_pairs = sorted_distinct(row_term_pairs.ravel())
        row_term_pairs = row_term_pairs[terms[row_term_pairs & 0xFFFFFFFF] != 0]
        return terms, row_term_pairs >> 32, row_term_pairs & 0xFFFFFFFF

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, vocabulary index and stem flag for each occurrence of a term in ``vocabulary``."""
        term_indices = (
            pc.index_in(self._table.ravel(), pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        term_indices = term_indices.reshape(self._table.shape)
        word_indices = np.flatnonzero((term_indices.max(axis=1) >= 0)[self._numbers])
        term_indices = term_indices[self._numbers[word_indices]]
        occurrences, columns = np.nonzero(term_indices >= 0)
        return (
            word_indices[occurrences],
            term_indices[occurrences, columns],
            columns > 0,
        )


class TermCounts(NamedTuple):
    """Each term's document frequency in the toxic and clean classes, and the ratio of clean to toxic documents."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    clean_per_toxic: float


def meets_lift_threshold(
    toxic_counts: Numbers,
    clean_counts: Numbers,
    clean_per_toxic: float,
    min_lift: float,
) -> Numbers:
    """Check whether a term is at least ``min_lift`` times more likely in toxic documents than in clean ones.

    Applies add-one smoothing to the clean count and requires the term to occur in at least two toxic documents.
    """
    return (toxic_counts >= 2) & (
        toxic_counts * clean_per_toxic >= min_lift * (clean_counts + 1)
    )


class LexiconVoters:
    """Counts hits per lexicon and pattern. A lexicon casts one vote for any hit and a second for a high hit density."""

    def __init__(
        self,
        lexicons: Mapping[str, str],
        patterns: Mapping[str, str],
        learned: TermCounts,
    ) -> None:
        lexicon_hashes = [
            Terms(pa.array([words], pa.string())).whole_words()
            for words in lexicons.values()
        ]
        self._vocabulary = pc.unique(
            np.concatenate([learned.terms, *lexicon_hashes])
        ).to_numpy()
        self._given = [np.isin(self._vocabulary, hashes) for hashes in lexicon_hashes]
        self._patterns = list(patterns.values())
        self._learned = learned
        lexicon_names = [
            *lexicons,
            *(
                f"{lift_tier}_{term_type}"
                for lift_tier in LIFTS
                for term_type in ("words", "stems")
            ),
        ]
        self._n_lexicons = len(lexicon_names)
        self.sources = [*lexicon_names, *patterns]
        self.names = [*self.sources, *(f"dense_{name}" for name in lexicon_names)]

    def hits(
        self, terms: Terms, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a matrix of hit counts with one row per text and one column per source.

        ``training_labels`` holds the label of each document the lexicons were learned from, and NaN for the rest.
        Training documents are scored with leave-one-out term counts, so the votes reflect accuracy on unseen texts.
        """
        word_indices, term_indices, is_stem = terms.find(self._vocabulary)
        match_masks = [in_lexicon[term_indices] for in_lexicon in self._given]

        doc_labels = (
            np.nan
            if training_labels is None
            else training_labels[terms.rows[word_indices]]
        )
        learned = self._learned
        toxic_counts, clean_counts = (
            np.append(counts, 0)[np.minimum(term_indices, len(counts))]
            for counts in (learned.toxic, learned.clean)
        )
        for min_lift in LIFTS.values():
            is_predictive = meets_lift_threshold(
                toxic_counts - (doc_labels == 1),
                clean_counts - (doc_labels == 0),
                learned.clean_per_toxic,
                min_lift,
            )
            match_masks += [is_predictive & ~is_stem, is_predictive & is_stem]

        n_texts = len(terms.n_words)
        lexicon_hits = [
            np.bincount(
                terms.rows[sorted_distinct(word_indices[mask])], minlength=n_texts
            )
            for mask in match_masks
        ]
        pattern_hits = [
            pc.count_substring_regex(terms.lowered, pattern).to_numpy()
            for pattern in self._patterns
        ]
        return np.column_stack([*lexicon_hits, *pattern_hits])

    def votes(self, hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter in ``names``."""
        is_dense = (
            hits[:, : self._n_lexicons]
            >= np.maximum(2, _DENSITY_THRESHOLD * n_words)[:, None]
        )
        return np.hstack([hits > 0, is_dense])


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the word bytes in lowercased UTF-8 text.

    Includes ASCII letters and digits, and all non-ASCII characters except U+0080 to U+00BF and U+2000 to U+203F.
    """
    is_word = (
        (data >= 0x80)
        | (data >= ord("a")) & (data <= ord("z"))
        | (data >= ord("0")) & (data <= ord("9"))
    )
    two_byte_symbols = np.flatnonzero(data[:-1] == 0xC2)
    three_byte_symbols = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word[two_byte_symbols[:, None] + np.arange(2)] = False
    is_word[three_byte_symbols[:, None] + np.arange(3)] = False
    return is_word
