"""Normalize obfuscated spellings to a canonical form, so a lexicon needs only one entry per term."""

import re
import unicodedata

import numpy as np

# Confusable characters for each Latin letter: Cyrillic, Greek and other homoglyphs, then digits and symbols.
# "1" can represent either "i" or "l", so both letters share one canonical form.
HOMOGLYPHS = {
    "a": "АаΑαɑ4",
    "b": "ВвЬьΒβ8",
    "c": "Ссϲ¢",
    "d": "ԁ",
    "e": "ЕеЄєΕε3",
    "g": "ɡ9",
    "h": "НнҺһΗ",
    "i": "ІіΙιıӀӏłl1",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "ОоΟοσø0",
    "p": "РрΡρ",
    "q": "ԛ",
    "r": "г",
    "s": "Ѕѕ5$",
    "t": "ТтΤτ7",
    "u": "υս",
    "v": "ѵν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}

# Symbols treated as letters inside a word and as punctuation at word boundaries.
INNER_SYMBOLS = {"!": "i", "@": "a"}

_INNER_SYMBOL = re.compile(rf"[{''.join(INNER_SYMBOLS)}](?<=\w.)(?=\w)")
_DELETED, _SPACE = 0, ord(" ")
_COMBINING_MARKS = range(0x300, 0x370)
_TABLE_SIZE = 0x20000


def build_folding_table() -> np.ndarray:
    """Build a lookup table mapping each code point in the first two Unicode planes to its canonical form."""
    canonical = {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }

    def fold_character(character: str) -> int:
        if character in canonical:
            return ord(canonical[character])
        category = unicodedata.category(character)
        if category == "Cf" or ord(character) in _COMBINING_MARKS:
            return _DELETED
        normalized = unicodedata.normalize("NFKC", character)
        character = normalized if len(normalized) == 1 else character
        lower = canonical.get(character, character).lower()[0]
        return (
            ord(canonical.get(lower, lower))
            if lower.isalnum() or category.startswith("M")
            else _SPACE
        )

    return np.array(
        [fold_character(chr(code_point)) for code_point in range(_TABLE_SIZE)],
        dtype="<u4",
    )


def fold(text: str, table: np.ndarray) -> str:
    """Return the words of ``text`` in canonical form, separated and surrounded by single spaces.

    Invisible characters and uncomposed combining accents are removed. Accented letters are preserved
    because they distinguish words.
    """
    text = _INNER_SYMBOL.sub(
        lambda match: INNER_SYMBOLS[match[0]], unicodedata.normalize("NFC", text)
    )
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    code_points = np.where(
        code_points < len(table), table.take(code_points, mode="clip"), code_points
    )
    code_points = code_points[code_points != _DELETED]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    return code_points[keep_mask].tobytes().decode("utf-32-le")
