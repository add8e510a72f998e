"""Text normalisation and HTML field extraction as JVM-side column expressions."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters with no canonical decomposition that still fold to ASCII.
MULTI_LETTER_FOLDS = {"ß": "ss", "æ": "ae", "Æ": "AE"}
SINGLE_LETTER_FOLDS = {"ø": "o", "Ø": "O"}

# Blocks scanned for accented Latin letters: Latin-1 Supplement, Latin
# Extended-A and -B, and Latin Extended Additional.
_LATIN_BLOCKS = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Pairs (accented letter, ASCII base) derived from Unicode canonical decomposition."""
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = SINGLE_LETTER_FOLDS.get(decomposed[0], decomposed[0]), decomposed[1:]
            if (len(decomposed) > 1 and base.isascii() and base.isalpha()
                    and all(unicodedata.category(m) == "Mn" for m in marks)):
                src.append(ch)
                dst.append(base)
    for ch, base in SINGLE_LETTER_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


@lru_cache(maxsize=1)
def _multi_letter_folds() -> dict[str, str]:
    """Letters that fold to two characters, with and without accents of their own."""
    letters = (chr(cp) for lo, hi in _LATIN_BLOCKS for cp in range(lo, hi + 1))
    bases = {ch: unicodedata.normalize("NFD", ch)[0] for ch in letters}
    return {ch: MULTI_LETTER_FOLDS[base] for ch, base in bases.items() if base in MULTI_LETTER_FOLDS}


def fold_accents(col: Column | str) -> Column:
    """Remove diacritics from Latin letters, keeping case: 'PÇA. CÓRREGO' -> 'PCA. CORREGO'.

    Composed letters go through one ``translate``; the few letters that fold
    to two characters use ``replace``; combining marks written after an ASCII
    letter are stripped.  Other characters are left unchanged.
    """
    c = F.col(col) if isinstance(col, str) else col
    for ch, rep in _multi_letter_folds().items():
        c = F.replace(c, F.lit(ch), F.lit(rep))
    src, dst = _fold_table()
    c = F.translate(c, src, dst)
    return F.regexp_replace(c, r"(?<=[A-Za-z])\p{Mn}+", "")


def fold_accents_lower(col: Column | str) -> Column:
    """The catalog's form of a name: lower-cased, then folded."""
    c = F.col(col) if isinstance(col, str) else col
    return fold_accents(F.lower(c))


def input_value(html: Column | str, field_id: str, filled: bool = False) -> Column:
    """The ``value="..."`` of the first ``<input>`` tag whose id is ``field_id``.

    The match never leaves one tag, so several tags on one HTML line do not
    merge.  The value is returned verbatim (entities stay encoded); a tag
    without a value attribute, or no tag, gives null; ``value=""`` gives ''.
    With ``filled``, tags whose value is blank are passed over too.
    """
    value = r'\svalue="[^"]*[^"\s][^"]*"' if filled else r'\svalue="[^"]*"'
    h = F.col(html) if isinstance(html, str) else html
    # Possessive repeats keep no way back, so a tag of any length takes no stack.
    tags = F.regexp_extract_all(h, F.lit(r"""<input\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""), 0)
    wanted = F.filter(
        tags,
        lambda t: t.rlike(r'\sid="' + field_id + r'"') & t.rlike(value),
    )
    first = F.get(wanted, 0)
    return F.when(first.isNotNull(), F.regexp_extract(first, r'\svalue="([^"]*)"', 1))
