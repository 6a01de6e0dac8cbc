"""English defaults for corpora that have no lexicon or stop word list."""

from __future__ import annotations

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    str_to_map,
    try_element_at,
    when,
)

from textlens.functions.text import lower_case

# Spark's English stop word list adds these seven entries to the classic 174-word list, which is the default here.
STOP_WORD_EXCEPTIONS = {"can", "don", "just", "now", "s", "t", "will"}

# Common irregular inflections, keyed by lemma.
IRREGULAR_FORMS = {
    "be": "am are is was were been being",
    "become": "became",
    "begin": "began begun",
    "bring": "brought",
    "build": "built",
    "child": "children",
    "come": "came",
    "do": "does did done doing",
    "find": "found",
    "foot": "feet",
    "get": "got gotten",
    "give": "gave given",
    "go": "goes went gone going",
    "grow": "grew grown",
    "have": "has had",
    "hold": "held",
    "keep": "kept",
    "know": "knew known",
    "lead": "led",
    "make": "made",
    "man": "men",
    "mouse": "mice",
    "run": "ran",
    "say": "said",
    "see": "saw seen",
    "take": "took taken",
    "tell": "told",
    "think": "thought",
    "tooth": "teeth",
    "use": "used using",
    "win": "won",
    "woman": "women",
    "write": "wrote written",
}

_IRREGULAR_BASES = {
    form: lemma for lemma, forms in IRREGULAR_FORMS.items() for form in forms.split()
}

# Rules for regular inflections, based on step 1 of Porter (1980). Each has a whole-word pattern and the suffix
# to append to its first capture group. The first matching rule is applied.
_CONSONANT = "[b-df-hj-np-tv-z]"
SUFFIX_RULES = (
    ("([a-z]{2,})ie[sd]", "y"),
    ("([a-z]+(?:ss|x|ch|sh))es", ""),
    ("([a-z]{3,})(?<![isu])s", ""),
    (r"([a-z]+[aeiou]([bdgmnprt]))\2(?:ed|ing)", ""),
    (
        f"([a-z]+(?:[^aeo]at|bl|iz|[cuv])|{_CONSONANT}+[aeiou](?![wxy]){_CONSONANT})(?:ed|ing)",
        "e",
    ),
    ("(?=[a-z]{5})([b-df-hj-np-tv-xz]*+[aeiouy][a-z]*)(?:(?<!e)ed|ing)", ""),
)


def stop_words() -> list[str]:
    """Return a general-purpose list of 174 English stop words."""
    return [
        word
        for word in StopWordsRemover.loadDefaultStopWords("english")
        if word not in STOP_WORD_EXCEPTIONS
    ]


def guess_lemma(token: Column) -> Column:
    """Guess the lowercase lemma of an English word from its spelling alone."""
    word = lower_case(token)
    map_entries = ",".join(
        f"{form}:{lemma}" for form, lemma in _IRREGULAR_BASES.items()
    )
    irregular_lemma = try_element_at(str_to_map(lit(map_entries)), word)
    rules = [(rf"\A{pattern}\z", f"$1{suffix}") for pattern, suffix in SUFFIX_RULES]
    candidates = [
        when(word.rlike(pattern), regexp_replace(word, pattern, replacement))
        for pattern, replacement in rules
    ]
    has_suffix = word.endswith("s") | word.endswith("ed") | word.endswith("ing")
    return coalesce(irregular_lemma, when(has_suffix, coalesce(*candidates)), word)


def guess_base_form(token: str) -> str:
    """Guess the lemma of a single word. Pure-Python equivalent of :func:`guess_lemma` for use inside tasks."""
    word = token.lower()
    if word in _IRREGULAR_BASES or not word.endswith(("s", "ed", "ing")):
        return _IRREGULAR_BASES.get(word, word)
    candidates = (
        match[1] + suffix
        for pattern, suffix in SUFFIX_RULES
        if (match := re.fullmatch(pattern, word))
    )
    return next(candidates, word)
