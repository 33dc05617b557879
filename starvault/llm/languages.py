"""Stop-word lists and language detection based on stop-word counts."""

from functools import cache

import numpy as np

from starvault.llm.words import HashedWords

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a an and are as at be been but by for from had has have he his i if in is it its not of on or "
    "she that the their there they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im in "
    "ist mit nach nicht oder sich sie sind und von war werden wie wir wird zu",
    "fr": "à au aux avec ce cette dans de des du elle en est et il je la le les mais ne nous on ou par pas "
    "plus pour que qui sa se son sont sur un une vous",
    "es": "a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se "
    "si sin son su sus un una y ya",
}
ALL_STOP_WORDS = frozenset(" ".join(STOP_WORDS.values()).split())
LANGUAGES = ("unknown", *STOP_WORDS)

_SLOT_SHIFT = 48


def detect_languages(words: HashedWords) -> list[str]:
    """Return the language with the highest stop-word count for each text.

    Texts without stop words are labelled ``unknown``. Ties go to the language listed first.
    """
    stop_hashes, language_matrix, prefix_filter = _build_stop_word_table()
    hashes, offsets = words.hashes, words.offsets
    positions = np.flatnonzero(prefix_filter[hashes >> _SLOT_SHIFT])
    stop_indices = np.searchsorted(stop_hashes, hashes[positions]) % len(stop_hashes)
    is_stop_word = stop_hashes[stop_indices] == hashes[positions]
    n_texts = len(offsets) - 1
    text_indices = np.repeat(
        np.arange(n_texts), np.diff(np.searchsorted(positions[is_stop_word], offsets))
    )
    counts = np.bincount(
        text_indices * len(stop_hashes) + stop_indices[is_stop_word],
        minlength=n_texts * len(stop_hashes),
    )
    return [
        LANGUAGES[i]
        for i in (counts.reshape(n_texts, len(stop_hashes)) @ language_matrix).argmax(
            axis=1
        )
    ]


@cache
def _build_stop_word_table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sorted stop-word hashes, their language membership matrix, and a hash-prefix filter."""
    words = sorted(ALL_STOP_WORDS)
    hashes = HashedWords([word.encode() for word in words]).hashes
    language_matrix = np.array(
        [
            [word in STOP_WORDS.get(lang, "").split() for lang in LANGUAGES]
            for word in words
        ]
    )
    prefix_filter = np.zeros(1 << (64 - _SLOT_SHIFT), bool)
    prefix_filter[hashes >> _SLOT_SHIFT] = True
    order = np.argsort(hashes)
    return hashes[order], language_matrix[order].astype(np.int64), prefix_filter
