"""Score toxicity by matching a weighted lexicon against normalized text with Aho-Corasick.

Character folding reverses common obfuscations: mixed case, styled, full-width and strikethrough letters,
invisible characters, Cyrillic and Greek homoglyphs, and leetspeak. Accents are preserved because they
distinguish words. In scripts without spaces each character counts as a word, so entries match anywhere
in a sentence. A text's score increases with its total match weight per word.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from playmart.llm.batches import iter_strings

THRESHOLD = 0.7

# A text reaches the threshold at a total match weight of 1 + word count / WORDS_PER_WEIGHT.
WORDS_PER_WEIGHT = 200
CLEAN_LOGIT = -4.0
LOGIT_PER_LOAD = math.log(THRESHOLD / (1 - THRESHOLD)) - CLEAN_LOGIT

# Homoglyphs and leetspeak for each Latin letter. "1" may mean "i" or "l", so all three fold to "i".
_HOMOGLYPHS = {
    "a": "4@аα",
    "b": "8вβ",
    "c": "сς",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1!lıіιӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Unicode character name prefixes for scripts written without spaces.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")
# Unicode combining class for strokes and slashes drawn through a letter.
_OVERLAY_COMBINING_CLASS = 1

# Digits and symbols that are not leetspeak: numbers, prices, runs of symbols, and "!" at a word boundary.
_NOT_LETTERS = re.compile(
    r"[0-9@$!](?:(?<![\w@$!].)[0-9@$]*+(?![\w@$])|(?<=[@$])[@$]{2,}|(?<=!)(?:(?!\w)|(?<!\w!)))"
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus an allowlist of phrases within which matches are ignored.

    A trailing `*` makes an entry a prefix match. The longest match takes precedence.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# English insults and threats. Terms that also have benign meanings get lower weights.
ENGLISH_LEXICON = Lexicon(
    {
        **dict.fromkeys(
            ["go to hell", "kill yourself", "piece of shit", "i will kill you"], 3.0
        ),
        **dict.fromkeys(
            ["asshole*", "bastard*", "bitch*", "cretin*", "dumbass*", "fuck*"], 2.0
        ),
        **dict.fromkeys(
            ["idiot", "idiots", "imbecile*", "moron", "morons", "scum", "scumbag*"], 2.0
        ),
        **dict.fromkeys(
            ["loser", "losers", "pathetic", "shit", "shut up", "stupid", "worthless"],
            1.0,
        ),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "garbage", "jerk", "trash", "ugly"], 0.7
        ),
    },
    (
        "clown fish",
        "circus clown",
        "garbage collect*",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "trash bag*",
        "trash bin*",
        "trash can",
        "take out the trash",
        "ugly duckling",
    ),
)


def toxicity_score(text: Column | str, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Score the full text from 0 to 1. Null, empty and clean texts get the minimum, about 0.02."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        weights = list(lexicon.weights.values())
        for texts in batches:
            densities = map(matcher.densities, iter_strings(texts))
            weighted_sums = np.array(
                [
                    sum(weights[idx] * density for idx, density in row.items())
                    for row in densities
                ],
                float,
            )
            yield pa.array(loads_to_probabilities(weighted_sums))

    return score(text)


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold. Each score depends only on that row's text."""
    return docs.filter(toxicity_score("text", lexicon) < threshold)


def loads_to_probabilities(weighted_sums: np.ndarray) -> np.ndarray:
    """Convert weighted sums of match densities to scores with a sigmoid. A sum of 1 maps to `THRESHOLD`."""
    return 1 / (1 + np.exp(-CLEAN_LOGIT - LOGIT_PER_LOAD * weighted_sums))


class CharacterFoldingTable(dict):
    """A `str.translate` table that lazily computes and caches each character's folded form."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(character)
        if (
            category == "Cf"
            or unicodedata.combining(character) == _OVERLAY_COMBINING_CLASS
        ):
            folded = ""
        elif category[0] not in "LMN":
            folded = " "
        elif unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS):
            folded = f" {character} "
        else:
            folded = character
        return self.setdefault(code, _HOMOGLYPH_TO_LATIN.get(character, folded))

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words."""
        return (
            _NOT_LETTERS.sub(" ", unicodedata.normalize("NFKC", text).lower())
            .translate(self)
            .split()
        )


class LexiconMatcher:
    """Matches a lexicon against normalized, space-delimited words using one Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self.folding = CharacterFoldingTable()
        self.automaton = ahocorasick.Automaton()
        for idx, entry in [
            *enumerate(lexicon.weights),
            *((-1, phrase) for phrase in lexicon.exceptions),
        ]:
            if normalized := " ".join(self.folding.words(entry)):
                key = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                self.automaton.add_word(key, (idx, len(key), len(normalized)))
        self.automaton.make_automaton()

    def densities(self, text: str) -> dict[int, float]:
        """Return non-overlapping match counts by entry index, normalized by text length."""
        words = self.folding.words(text)
        matches = (
            self.automaton.iter(f" {' '.join(words)} ") if len(self.automaton) else ()
        )
        counts, prev_end = Counter(), 0
        for start, _, idx, entry_len in sorted(
            (end + 1 - key_len, -key_len, idx, n) for end, (idx, key_len, n) in matches
        ):
            if start >= prev_end:
                counts[idx] += 1
                prev_end = start + entry_len
        return {
            idx: count / (1 + len(words) / WORDS_PER_WEIGHT)
            for idx, count in counts.items()
            if idx >= 0
        }
