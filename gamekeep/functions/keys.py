"""Match keys and stable keys as Spark column expressions.

``slug`` turns a release name into the text that decides which releases are the
same game; ``stable_key`` turns any text into a repeatable, name-based UUID.
Both are built only from built-in functions, so they stay inside whole-stage
codegen and need no Python at run time.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters a slug keeps: space, tab, LF, VT, FF, CR.
_ASCII_SPACE = " \t\n\x0b\x0c\r"
_ASCII_ALNUM = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """Map every non-ASCII character that survives a slug to what survives.

    A slug decomposes a name canonically (NFD), drops combining marks and then
    drops everything that is not an ASCII letter, digit or whitespace. For the
    characters where something is left over, that remainder is always a single
    ASCII letter or digit (for example 'é' -> 'e', the Kelvin sign -> 'K').
    The table is derived here from the Unicode database rather than written out,
    and feeds ``F.translate``: Spark has no normalisation function, but a
    one-to-one character map gives the same result.
    """
    keep = set(_ASCII_ALNUM + _ASCII_SPACE)
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Cs":
            continue
        kept = "".join(
            c
            for c in unicodedata.normalize("NFD", ch)
            if not unicodedata.category(c).startswith("M") and c in keep
        )
        if kept:
            if len(kept) != 1:
                raise ValueError(f"U+{cp:04X} folds to {kept!r}, not one character")
            src.append(ch)
            dst.append(kept)
    return "".join(src), "".join(dst)


def slug(name: Column) -> Column:
    """The game match key of a release name; null stays null.

    Steps: fold accented letters to their base letter; delete every character
    that is not an ASCII letter, ASCII digit or ASCII whitespace; strip
    whitespace at both ends; turn each inner whitespace run into '_'; lowercase.
    Hyphens, underscores, symbols and non-Latin scripts are deleted, not
    replaced, so 'Star-Pilot 2' -> 'starpilot_2' and '星の旅' -> ''.
    Lowercasing happens on pure ASCII text, so no locale can change it.
    """
    src, dst = accent_fold_table()
    folded = F.translate(name, src, dst)
    kept = F.regexp_replace(folded, r"[^A-Za-z0-9 \t\n\x0B\f\r]", "")
    stripped = F.regexp_replace(kept, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")
    joined = F.regexp_replace(stripped, r"[ \t\n\x0B\f\r]+", "_")
    return F.lower(joined)


def stable_key(text: Column) -> Column:
    """Version-3 name-based UUID of the UTF-8 bytes of ``text``, no namespace.

    Null stays null. The 32 hex digits of MD5(text) get digit 13 set to '3'
    (the version) and digit 17 mapped to 8, 9, a or b (the variant), and are
    grouped 8-4-4-4-12. ``concat`` (not ``concat_ws``) keeps a null input null.
    """
    digest = F.md5(text.cast("string"))
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-3"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        # Variant digit: value modulo 4 picks one of 8, 9, a, b.
        F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab"),
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def key_bytes(key: Column) -> Column:
    """The 16 bytes that a stable key writes as 36 characters."""
    return F.unhex(F.translate(key, "-", ""))


def key_text(data: Column) -> Column:
    """The stable key of 16 bytes: the inverse of ``key_bytes``."""
    return F.regexp_replace(F.lower(F.hex(data)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def composite_key(*parts: Column) -> Column:
    """Stable key of parts joined by '_', null parts skipped.

    A collection is keyed by (set id, game key) and a trophy by (collection
    key, rank); a null game or rank leaves just the remaining parts.
    """
    return stable_key(F.concat_ws("_", *[p.cast("string") for p in parts]))


def game_key(name: Column) -> Column:
    """Game key of a release name: the stable key of its slug."""
    return stable_key(slug(name))
