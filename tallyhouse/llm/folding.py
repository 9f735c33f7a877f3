"""Normalize common word obfuscations: mixed case, accents, homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

from tallyhouse.llm.memo import MemoCache

# Cyrillic, Greek and small capital letters, and digits, that are substituted for each Latin letter.
_HOMOGLYPHS = {
    "a": "АаΑαᴀ4",
    "b": "ВвЬьΒβʙ8",
    "c": "СсϹϲᴄ",
    "d": "ԁᴅđ",
    "e": "ЕеЄєΕεᴇ3",
    "g": "ɡɢ69",
    "h": "НнҺһΗʜ",
    "i": "ІіΙιıɪ1",
    "j": "Јјϳᴊ",
    "k": "КкΚκᴋ",
    "l": "ӏʟł",
    "m": "МмΜᴍ",
    "n": "пΝηɴ",
    "o": "ОоΟοσᴏø0",
    "p": "РрΡρᴘ",
    "q": "Ԛԛ",
    "r": "гʀ",
    "s": "Ѕѕꜱ5",
    "t": "ТтΤτᴛ7",
    "u": "υμᴜ",
    "v": "Ѵѵνᴠ",
    "w": "Ԝԝωᴡ",
    "x": "ХхΧχ",
    "y": "УуΥγʏ",
    "z": "Ζᴢ",
}
# Symbols that represent a letter only when they are part of a word.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "l"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!|]+")


def normalize_words(text: str) -> list[str]:
    """Split text into normalized lowercase words. Standalone numbers are not leetspeak and are dropped."""
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text)
        .translate(_CODEPOINT_CACHE)
        .split()
    )


def _decode_leetspeak(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    after_letter = text[max(start - 1, 0) : start].isalpha()
    before_letter = text[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return " "
    word_chars = run[0] if before_letter else run[0].rstrip("!|")
    # A single @ at the start of a word is a mention.
    word_chars = (
        word_chars
        if after_letter
        else "" if word_chars == "@" else word_chars.lstrip("!|")
    )
    return "".join(_SYMBOL_TO_LETTER.get(char, char) for char in word_chars)


def _normalize_codepoint(code: int) -> str:
    decomposed = _HOMOGLYPH_TO_LETTER.get(chr(code)) or unicodedata.normalize(
        "NFKD", chr(code)
    )
    visible = (
        char
        for char in decomposed
        if unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf")
    )
    casefolded = "".join(
        _HOMOGLYPH_TO_LETTER.get(char, char) for char in visible
    ).casefold()
    return "".join(
        _HOMOGLYPH_TO_LETTER.get(char, char) if char.isalnum() else " "
        for char in casefolded
    )


_CODEPOINT_CACHE = MemoCache(_normalize_codepoint)
