"""English (Porter2 / Snowball) stemmer, written from the published algorithm.

Pure Python, no dependencies: it runs inside Arrow UDFs on the executors, where
it is applied to each batch's distinct words only (see ``analyze.py``).
"""

from __future__ import annotations

from functools import lru_cache

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Whole-word exceptions of the English Snowball stemmer, checked before any step.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once step 1a has run.
_EXCEPTIONS_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)
# Prefixes after which region R1 starts, instead of the usual rule.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti",
    "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _is_vowel(ch: str) -> bool:
    return ch in _VOWELS


def _after_vowel_consonant(w: str, start: int) -> int:
    """Index just after the first non-vowel that follows a vowel at or after ``start``."""
    for i in range(start + 1, len(w)):
        if not _is_vowel(w[i]) and _is_vowel(w[i - 1]):
            return i + 1
    return len(w)


def _regions(w: str) -> tuple[int, int]:
    r1 = next((len(p) for p in _R1_PREFIXES if w.startswith(p)), None)
    if r1 is None:
        r1 = _after_vowel_consonant(w, 0)
    return r1, _after_vowel_consonant(w, r1)


def _short_syllable_at_end(w: str) -> bool:
    n = len(w)
    if n >= 3:
        return (not _is_vowel(w[-3])) and _is_vowel(w[-2]) and (not _is_vowel(w[-1])) and w[-1] not in "wxY"
    if n == 2:
        return _is_vowel(w[0]) and not _is_vowel(w[1])
    return False


def _has_vowel(s: str) -> bool:
    return any(_is_vowel(c) for c in s)


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ied") or w.endswith("ies"):
        return w[:-2] if len(w) > 4 else w[:-1]
    if w.endswith("us") or w.endswith("ss"):
        return w
    if w.endswith("s"):
        if _has_vowel(w[:-2]):
            return w[:-1]
        return w
    return w


def _step1b(w: str, r1: int) -> str:
    for suf in ("eedly", "eed"):
        if w.endswith(suf):
            if len(w) - len(suf) >= r1:
                return w[: -len(suf)] + "ee"
            return w
    for suf in ("ingly", "edly", "ing", "ed"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if stem.endswith(_DOUBLES):
                return stem[:-1]
            if r1 >= len(stem) and _short_syllable_at_end(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        return w[:-1] + "i"
    return w


def _step2(w: str, r1: int) -> str:
    for suf, rep in _STEP2:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start < r1:
                return w
            if suf == "ogi":
                return w[:start] + rep if start > 0 and w[start - 1] == "l" else w
            if suf == "li":
                return w[:start] if start > 0 and w[start - 1] in _LI_ENDINGS else w
            return w[:start] + rep
    return w


def _step3(w: str, r1: int, r2: int) -> str:
    for suf, rep in _STEP3:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start < r1:
                return w
            if suf == "ative":
                return w[:start] if start >= r2 else w
            return w[:start] + rep
    return w


def _step4(w: str, r2: int) -> str:
    for suf in _STEP4:
        if w.endswith(suf):
            start = len(w) - len(suf)
            if start < r2:
                return w
            if suf == "ion":
                return w[:start] if start > 0 and w[start - 1] in "st" else w
            return w[:start]
    return w


def _step5(w: str, r1: int, r2: int) -> str:
    if w.endswith("e"):
        start = len(w) - 1
        if start >= r2 or (start >= r1 and not _short_syllable_at_end(w[:-1])):
            return w[:-1]
        return w
    if w.endswith("l"):
        start = len(w) - 1
        if start >= r2 and start > 0 and w[start - 1] == "l":
            return w[:-1]
    return w


@lru_cache(maxsize=1 << 18)
def stem(word: str) -> str:
    """Porter2 stem of one lower-case word."""
    if len(word) <= 2:
        return word
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in _VOWELS):
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _regions(w)
    w = _step1a(w)
    if w in _EXCEPTIONS_AFTER_1A:
        return w
    w = _step1b(w, r1)
    w = _step1c(w)
    w = _step2(w, r1)
    w = _step3(w, r1, r2)
    w = _step4(w, r2)
    w = _step5(w, r1, r2)
    return w.replace("Y", "y")
