"""Whitespace stripping and title-casing for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    substring,
    when,
)

from orderloom.functions.reuse import reusable

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# U+0149 is the only letter whose title case (U+02BC followed by N) starts with an uncased character.
_WORD_START = rf"{_CASED}|\u02bcN"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only U+0020."""
    # Fast path: most values start and end with visible ASCII, and checking is far cheaper than trimming.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_stripped, text).otherwise(btrim(text, lit(WHITESPACE)))


@reusable
def tidy(text: Column) -> Column:
    """Strip whitespace and replace null with an empty string."""
    return coalesce(strip(text), lit(""))


@reusable
def title(text: Column, common: tuple[str, ...] = ()) -> Column:
    """Title-case each sequence of letters: `t-shirt` becomes `T-Shirt` and `3d` becomes `3D`.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted before each
    sequence. `common` lists frequent values that are already in title case and skip conversion.
    """
    spaced = regexp_replace(text, f"{_CASED}+", " $0")
    title_cased = regexp_replace(initcap(spaced), f" (?={_WORD_START})", "")
    return (
        when(text.isin(*common), text).otherwise(title_cased) if common else title_cased
    )


@reusable
def is_word(text: Column, word: str) -> Column:
    """Compare the text to the lowercase `word`, ignoring case. Null text returns false."""
    return lower(text).eqNullSafe(word)
