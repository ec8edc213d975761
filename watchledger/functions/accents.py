"""Accent stripping for join keys.

Spark has accent-insensitive collations, but a collated column cannot be bucketed and loses its
collation in Arrow. Normalizing the key once makes it compare consistently everywhere.
"""

import re
import unicodedata
from functools import cache

# Combining accents of the Latin, Greek and Cyrillic scripts, and the code points of their letters.
_ACCENT_PATTERN = r"[\u0300-\u036f]"
_LETTER_CODE_POINTS = range(0xC0, 0x2000)

# Lowercase letters with no Unicode decomposition, mapped to the ASCII letters they collate as.
_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "ø": "o",
    "đ": "d",
    "ħ": "h",
    "ł": "l",
    "œ": "oe",
}


def strip_accents(text: str) -> str:
    """Return SQL to strip accents from lowercase text. ASCII (nearly every id) passes through."""
    base_letters = _build_base_letter_map()
    stripped = f"translate({text}, '{''.join(base_letters)}', '{''.join(base_letters.values())}')"
    stripped = f"regexp_replace({stripped}, r'{_ACCENT_PATTERN}', '')"
    for letter, replacement in _TRANSLITERATIONS.items():
        stripped = f"replace({stripped}, '{letter}', '{replacement}')"
    return f"if(octet_length({text}) = length({text}), {text}, {stripped})"


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each precomposed accented lowercase letter to its base letter."""
    lowercase_letters = filter(str.islower, map(chr, _LETTER_CODE_POINTS))
    decomposed = (
        (letter, unicodedata.normalize("NFD", letter)) for letter in lowercase_letters
    )
    return {
        letter: parts[0]
        for letter, parts in decomposed
        if re.fullmatch(f".{_ACCENT_PATTERN}+", parts)
    }
