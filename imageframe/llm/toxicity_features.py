"""Dense feature extraction for the toxicity classifier, one batch of texts at a time."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from imageframe.llm.ragged import Ragged
from imageframe.llm.words import TokenizedTexts, positions_in, split_words

# Minimum lexicon weights for a weak, moderate and strong toxicity signal.
WEIGHT_THRESHOLDS = (0.2, 0.5, 0.8)

# Word prefixes of these lengths are lexicon entries too, to cover inflected forms.
_STEM_LENGTHS = (3, 5)
# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = pa.array(
    "you your yours yourself yourselves youre u ur "
    "du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos "
    "tú tus usted ustedes vosotros".split()
)
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#%_.]+\pL"
_PROXIMITY_WINDOW = 8


class Lexicon(NamedTuple):
    """Words and stems, each weighted from 0 to 1 by how strongly it indicates toxicity."""

    entries: pa.Array
    weights: np.ndarray


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip punctuation and undo obfuscation such as ``1d.i0t``."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    is_mixed = pc.invert(pc.or_(pc.utf8_is_alpha(trimmed), pc.utf8_is_numeric(trimmed)))
    mixed = trimmed.filter(is_mixed)
    for symbol, letter in _LEETSPEAK_MAP.items():
        mixed = pc.replace_substring(mixed, symbol, letter)
    return pc.replace_with_mask(
        trimmed, is_mixed, pc.replace_substring_regex(mixed, r"\PL", "")
    )


def _remap_vocabulary(words: TokenizedTexts, replacements: pa.Array) -> TokenizedTexts:
    encoded = pc.dictionary_encode(replacements)
    codes = encoded.indices.to_numpy().take(words.texts.values)
    return TokenizedTexts(encoded.dictionary, words.texts.with_values(codes))


def extract_lexicon_entries(words: TokenizedTexts) -> list[TokenizedTexts]:
    """Convert texts to lexicon entries: normalized words, followed by stems of each length."""
    normalized = _remap_vocabulary(words, _normalize_words(words.vocabulary))
    stems_by_length = (
        pc.utf8_replace_slice(normalized.vocabulary, length, 1 << 31, f"-{length}")
        for length in _STEM_LENGTHS
    )
    return [
        normalized,
        *(_remap_vocabulary(normalized, stems) for stems in stems_by_length),
    ]


def _pronoun_proximity(
    texts: Ragged, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Sum, per text, the inverse distance from each hit to the nearest pronoun in the window."""

    def get_text_indices(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(texts.offsets, positions, side="right") - 1

    # Add a gap between texts so that the window never crosses a text boundary.
    shifted_hits, shifted_pronouns = (
        positions + get_text_indices(positions) * _PROXIMITY_WINDOW
        for positions in (hits, pronouns)
    )
    padded = np.concatenate([[-np.inf], shifted_pronouns, [np.inf]])
    right = np.searchsorted(padded, shifted_hits)
    distances = np.minimum(
        padded[right] - shifted_hits, shifted_hits - padded[right - 1]
    ).clip(1)
    return np.bincount(
        get_text_indices(hits), (distances <= _PROXIMITY_WINDOW) / distances, len(texts)
    )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return per-text feature arrays keyed by name. All features are 0 for an empty text."""
    words = split_words(texts)
    views = extract_lexicon_entries(words)
    n_words = np.maximum(words.texts.lengths, 1)
    features = {}
    is_hit = np.zeros(len(words.texts.values), bool)
    view_names = ["word", *(f"stem{length}" for length in _STEM_LENGTHS)]
    for name, (entries, entry_ids) in zip(view_names, views, strict=True):
        entry_weights = np.append(lexicon.weights, 0)[
            positions_in(entries, lexicon.entries)
        ]
        word_weights = entry_weights.astype(np.float32).take(entry_ids.values)
        is_hit |= word_weights >= WEIGHT_THRESHOLDS[1]
        hits = entry_ids.with_values(word_weights).keep(
            word_weights >= WEIGHT_THRESHOLDS[0]
        )
        features[f"{name}_strongest"] = hits.reduce(np.maximum)
        for threshold in WEIGHT_THRESHOLDS:
            n_hits = hits.with_values(hits.values >= threshold).reduce()
            features[f"{name}_hits_{threshold}"] = n_hits
            features[f"{name}_density_{threshold}"] = n_hits / n_words

    def map_to_words(view: TokenizedTexts, vocab_values: pa.Array) -> Ragged:
        return view.texts.with_values(
            vocab_values.to_numpy(zero_copy_only=False).take(view.texts.values)
        )

    pronouns = map_to_words(
        views[0], pc.is_in(views[0].vocabulary, _SECOND_PERSON_PRONOUNS)
    )
    features["second_person_rate"] = pronouns.reduce() / n_words
    positions = np.flatnonzero(is_hit), np.flatnonzero(pronouns.values)
    features["second_person_proximity"] = _pronoun_proximity(words.texts, *positions)
    vocab = words.vocabulary
    style = {
        "shouting_rate": pc.and_(
            pc.utf8_is_upper(vocab), pc.greater(pc.utf8_length(vocab), 2)
        ),
        "capitalised_rate": pc.utf8_is_title(vocab),
        "punctuation_rate": pc.invert(pc.utf8_is_alnum(vocab)),
        "exclamation_rate": pc.count_substring(vocab, "!"),
        "question_rate": pc.count_substring(vocab, "?"),
        "obfuscation_rate": pc.match_substring_regex(vocab, _OBFUSCATION_PATTERN),
    }
    return features | {
        name: map_to_words(words, values).reduce() / n_words
        for name, values in style.items()
    }
