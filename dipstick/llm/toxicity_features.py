"""Dense feature extraction for toxicity scoring. Each distinct word is processed once per batch."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dipstick.llm.arrays import distinct, lengths_to_offsets, split_words

# Common insults in English, German, French and Spanish. The rest of the lexicon is learned from labelled documents.
INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb fool fuck fucking idiot idiots imbecile jerk loser losers
    moron morons pathetic scum shit stupid trash worthless
    abschaum arschloch dummkopf trottel versager vollidiot
    abruti connard crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you you're your yours yourself
    dein deine dich dir du euch
    toi ton tu votre vous
    tú tus usted ustedes vosotros
""".split()

# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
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

# Prefix lengths for lexicon terms; 0 means the whole word.
STEM_LENGTHS = (0, 3, 4, 5, 6, 7)

# Lexicon matches are counted at each minimum strength, so the trees can weight weak and strong terms differently.
STRENGTH_TIERS = (4, 8, 16, 32, 64, 128)

FEATURES = (
    "log_words",
    "log_abusive_words",
    "insult_density",
    *(f"lexicon_density_{tier}" for tier in STRENGTH_TIERS),
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_MIN_ABUSIVE_STRENGTH = 16
_NEARBY_WORDS = 3
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._]+\pL|^[0-9@$]\pL\pL"
_DEOBFUSCATION_TABLE = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("*._"))

# Maps stem length to (terms, strengths).
Lexicon = dict[int, tuple[pa.Array, np.ndarray]]


class WordBatch:
    """A batch of texts split into words, in raw and normalized form."""

    def __init__(self, texts: pa.Array):
        self._written, self._uses, self._offsets = split_words(texts.cast(pa.string()))
        self._rows = np.repeat(np.arange(len(texts)), np.diff(self._offsets))
        self._obfuscated = pc.match_substring_regex(self._written, _OBFUSCATION_PATTERN)
        lowercased = pc.utf8_rtrim(pc.utf8_lower(self._written), _PUNCTUATION)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in lowercased.filter(self._obfuscated).to_pylist()
        ]
        lowercased = pc.replace_with_mask(
            lowercased, self._obfuscated, pa.array(deobfuscated, pa.string())
        )
        self._plain = pc.utf8_ltrim(lowercased, _PUNCTUATION)

    def counts(
        self, classes: np.ndarray, num_classes: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct normalized words and their document frequencies per class."""
        encoded = self._plain.dictionary_encode()
        num_texts = len(classes)
        occurrences = encoded.indices.to_numpy().astype(np.int64)[self._uses]
        word_ids, rows = np.divmod(
            distinct(occurrences * num_texts + self._rows), num_texts
        )
        counts = np.bincount(
            word_ids * num_classes + classes[rows],
            minlength=len(encoded.dictionary) * num_classes,
        )
        return encoded.dictionary, counts.reshape(-1, num_classes).T

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return one row of ``FEATURES`` per text. All except the log counts are normalized by word count."""
        strengths = np.zeros(len(self._written))
        for length, (terms, weights) in lexicon.items():
            term_indices = (
                pc.index_in(self._stems(length), terms).fill_null(-1).to_numpy()
            )
            strengths = np.maximum(strengths, np.append(weights, 0)[term_indices])
        is_insult = _to_numpy_mask(pc.is_in(self._plain, pa.array(INSULTS)))
        is_second_person = _to_numpy_mask(
            pc.is_in(self._plain, pa.array(SECOND_PERSON))
        )[self._uses]
        is_abusive = (is_insult | (strengths >= _MIN_ABUSIVE_STRENGTH))[self._uses]
        selectors = [
            is_insult[self._uses],
            *((strengths >= tier)[self._uses] for tier in STRENGTH_TIERS),
            is_second_person,
            self._near(is_abusive, is_second_person),
            _to_numpy_mask(
                pc.and_(
                    pc.utf8_is_upper(self._written),
                    pc.greater(pc.utf8_length(self._plain), 1),
                )
            )[self._uses],
            _to_numpy_mask(pc.ends_with(self._written, "!"))[self._uses],
            ~_to_numpy_mask(pc.utf8_is_alnum(self._written))[self._uses],
            _to_numpy_mask(self._obfuscated)[self._uses],
        ]
        word_counts = np.diff(self._offsets)
        abusive_counts, *counts = (
            np.bincount(self._rows[selector], minlength=len(word_counts))
            for selector in [is_abusive, *selectors]
        )
        return np.column_stack(
            [
                np.log1p(word_counts),
                np.log1p(abusive_counts),
                *(count / np.maximum(word_counts, 1) for count in counts),
            ]
        )

    def _stems(self, length: int) -> pa.Array:
        return (
            pc.utf8_slice_codeunits(self._plain, 0, length) if length else self._plain
        )

    def _near(self, target_mask: np.ndarray, context_mask: np.ndarray) -> np.ndarray:
        """Return the positions of target words within ``_NEARBY_WORDS`` of a context word in the same text."""
        positions = np.flatnonzero(target_mask)
        prefix_sums = lengths_to_offsets(context_mask)
        start = np.maximum(
            positions - _NEARBY_WORDS, self._offsets[self._rows[positions]]
        )
        stop = np.minimum(
            positions + _NEARBY_WORDS + 1, self._offsets[self._rows[positions] + 1]
        )
        return positions[prefix_sums[stop] > prefix_sums[start]]


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)
