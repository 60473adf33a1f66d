"""Lexicon and regex voters (labelling functions). Each votes or abstains, and the label model weights the votes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.common.arrays import offsets_to_row_indices
from starmart.llm.common.words import ALPHANUMERIC, split_words

# A lexicon's "dense" voter fires when its matches exceed this fraction of a text's words.
DENSITY_THRESHOLD = 0.01


@dataclass(frozen=True)
class Bags:
    """Lower-case bag-of-words representation of texts, with a `count` for each distinct (`row`, `word`) pair."""

    texts: pa.Array
    lengths: np.ndarray
    vocabulary: pa.Array
    row: np.ndarray
    word: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        words = split_words(texts, ALPHANUMERIC, lower=True)
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), "“”„‘’«»¡¿…–—"
        ).dictionary_encode()
        word_ids = normalized.indices.to_numpy()[words.ids]
        packed_keys, counts = np.unique(
            offsets_to_row_indices(words.bounds) << 32 | word_ids, return_counts=True
        )
        return cls(
            texts,
            words.counts,
            normalized.dictionary,
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            counts,
        )


@dataclass(frozen=True)
class Lexicon:
    """A term list with three voters: any match, at least two distinct matching words, and high match density.

    A term is a lower-case word, or a stem that ends in `*`.
    """

    name: str
    terms: Sequence[str]
    toxic: bool = True

    @property
    def voters(self) -> list[str]:
        return [f"{self.name} {rule}" for rule in ("present", "varied", "dense")]

    def votes(self, bags: Bags) -> list[np.ndarray]:
        in_lexicon = pc.is_in(bags.vocabulary, pa.array(self.terms, pa.string()))
        stems = [term[:-1] for term in self.terms if term.endswith("*")]
        for length in set(map(len, stems)):
            in_lexicon = pc.or_(
                in_lexicon,
                pc.is_in(
                    pc.utf8_slice_codeunits(bags.vocabulary, 0, length), pa.array(stems)
                ),
            )
        is_match = in_lexicon.to_numpy(zero_copy_only=False)[bags.word]
        distinct_matches = np.bincount(bags.row[is_match], minlength=len(bags.lengths))
        total_matches = np.bincount(
            bags.row[is_match], bags.count[is_match], len(bags.lengths)
        )
        return [
            distinct_matches > 0,
            distinct_matches > 1,
            total_matches > DENSITY_THRESHOLD * bags.lengths,
        ]


@dataclass(frozen=True)
class Pattern:
    """A single voter that fires when a text matches a regular expression (RE2 syntax)."""

    name: str
    regex: str
    toxic: bool = True

    @property
    def voters(self) -> list[str]:
        return [self.name]

    def votes(self, bags: Bags) -> list[np.ndarray]:
        return [
            pc.match_substring_regex(bags.texts, self.regex)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ]


Cue = Lexicon | Pattern

# Common abusive terms in English, German, French and Spanish, plus typical attack patterns.
DEFAULT_CUES: tuple[Cue, ...] = (
    Lexicon(
        "insults",
        """
        buffoon* clown clowns coward* cretin* dumb dumbass* fool fools halfwit* idiot* imbecile* jerk jerks loser*
        moron* nitwit* stupid* depp dummkopf* trottel* versager* vollidiot* abruti* crétin* imbécil* estúpid* tarad*
        """.split(),
    ),
    Lexicon(
        "contempt",
        """
        degenerates despicable disgusting filth* lowlife* pathetic repulsive scum* subhuman* trash vermin vile
        worthless abschaum ekelhaft* gesindel widerlich* minable* ordure racaille* asqueros* escoria patétic*
        """.split(),
    ),
    Lexicon(
        "profanity",
        """
        asshole* bastard* bitch* bullshit dickhead* fuck* motherfuck* shit shitty wanker* arschloch* scheiß*
        connard* merde putain cabrón gilipollas mierda
        """.split(),
    ),
    Lexicon(
        "courtesy",
        "appreciat* grateful please sorry thank* bitte danke merci gracias".split(),
        toxic=False,
    ),
    Pattern(
        "personal attack",
        r"(?i)\byou(?:'re| are)?(?: \w+){0,3} (?:disgrace|dumb|fool|idiot|loser|moron|stupid|ugly|useless|worthless)",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:drop dead|get lost|go to hell|nobody likes you|screw you|shut up)\b",
    ),
    Pattern("threat", r"(?i)\b(?:i|we)(?:'ll| will) (?:destroy|hurt|kill) you\b"),
    Pattern("death wish", r"(?i)\b(?:kill yourself|you (?:should|deserve to) die)\b"),
    Pattern(
        "masked profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)"
    ),
    Pattern("shouting", r"(?:[A-Z]{2,}[!?,]* ){3}[A-Z]{2,}!"),
)


def build_vote_matrix(cues: Sequence[Cue], bags: Bags) -> np.ndarray:
    """Build a boolean matrix of votes with one row per text and one column per voter."""
    return np.column_stack([votes for cue in cues for votes in cue.votes(bags)])
