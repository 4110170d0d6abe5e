"""Column expressions for the export's text fields: ids, numbers and labels.

All of them are built-in Spark expressions, so they never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import UNKNOWN

# Characters U+0000 to U+001F, which label cleaning deletes (Excel's CLEAN).
_CONTROL_CHARS = "[\\x00-\\x1F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim ASCII spaces (only U+0020) at both ends; tabs and U+00A0 stay."""
    return F.trim(_col(c))


def digits_as(c: Column | str, type_name: str = "bigint", max_digits: int | None = None) -> Column:
    """The text with ASCII spaces trimmed as a number when it is all ASCII digits, else NULL.

    `max_digits` caps the accepted length; a value that does not fit the type is NULL too.
    """
    t = trim_spaces(c)
    width = "+" if max_digits is None else "{1,%d}" % max_digits
    return F.when(t.rlike("^[0-9]%s\\z" % width), t.try_cast(type_name))


def usable_id(c: Column | str = "delivery_id") -> Column:
    """A delivery id is usable when, trimmed of ASCII spaces, it is 1 to 18 ASCII digits.

    Usable ids compare as numbers, so padded and zero-led spellings are the same id.
    """
    return digits_as(c, "bigint", max_digits=18)


# Title-case digraph letters and their upper-case forms; `initcap` yields the former.
_TITLECASE_DIGRAPHS = ("\u01c5\u01c8\u01cb\u01f2", "\u01c4\u01c7\u01ca\u01f1")


def squeeze_spaces(c: Column | str) -> Column:
    """Delete U+0000..U+001F, collapse runs of ASCII spaces to one and trim ASCII spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(_col(c), _CONTROL_CHARS, ""), " {2,}", " "))


# Labels that cleaning leaves unchanged, recognised by one regex: ASCII words that are
# one capital and lower-case letters, separated by one space, a hyphen or " - ".
# The repeats are possessive, so a label of any length is matched without recursion.
_CANONICAL_ASCII = "^[A-Z][a-z]*+(?:(?: |-| - )[A-Z][a-z]*+)*+\\z"
# Labels in which every ASCII word follows a space, perhaps padded, so `initcap` alone is enough.
_SPACED_ASCII = "^ *+[A-Za-z]++(?: (?:- )?[A-Za-z]++)*+ *+\\z"


def clean_label(c: Column | str) -> Column:
    """Canonical spelling of a region, carrier or status label.

    Delete U+0000..U+001F, collapse runs of ASCII spaces to one, trim ASCII spaces,
    then upper-case the first letter of each maximal run of Unicode letters and
    lower-case the rest of the run (so MID-VALLEY becomes Mid-Valley). Other
    characters, U+00A0 included, are kept. NULL stays NULL, empty stays empty.

    `initcap` capitalises only after a space, so labels are cut after every non-letter and
    their pieces capitalised one by one. Labels already in canonical ASCII form (most of
    them) and those that differ by case or padding alone skip those steps.

    The pieces go through `transform`, which Spark doesn't fuse with other columns into one
    method. A method with all fields' cleaning is too large for the JVM to compile.
    """
    x = _col(c)
    pieces = F.regexp_extract_all(squeeze_spaces(x), F.lit("\\p{L}*+\\P{L}?"), F.lit(0))
    titled = F.array_join(F.transform(pieces, lambda piece: F.initcap(piece)), "")
    titled = F.translate(titled, *_TITLECASE_DIGRAPHS)
    return F.when(x.rlike(_CANONICAL_ASCII), x).when(x.rlike(_SPACED_ASCII), F.initcap(F.trim(x))).otherwise(titled)


def label_or_unknown(cleaned: Column | str) -> Column:
    """A cleaned label, or Unknown when it is NULL or empty."""
    return F.coalesce(F.nullif(_col(cleaned), F.lit("")), F.lit(UNKNOWN))


def clean_label_or_unknown(c: Column | str) -> Column:
    """`clean_label` followed by the Unknown fallback."""
    return label_or_unknown(clean_label(c))


# Raw text that cleans to nothing or to Unknown: ASCII spaces and control characters
# around the letters u-n-k-n-o-w-n in any case, control characters between them.
_UNKNOWN_OR_BLANK = (
    "(?iu)^[\\x00-\\x20]*"
    "(?:u[\\x00-\\x1F]*n[\\x00-\\x1F]*k[\\x00-\\x1F]*n[\\x00-\\x1F]*o[\\x00-\\x1F]*w[\\x00-\\x1F]*n[\\x00-\\x20]*)?\\z"
)


def is_unknown_label(c: Column | str) -> Column:
    """Whether a raw label cleans to Unknown (NULL, blank, or spelling Unknown).

    One regex over the raw text, so lines can be ranked by it before any cleaning.
    """
    x = _col(c)
    return x.isNull() | x.rlike(_UNKNOWN_OR_BLANK)


def is_blank_label(c: Column | str) -> Column:
    """True when cleaning would leave nothing: NULL, or only spaces and control characters."""
    x = _col(c)
    return x.isNull() | x.rlike("^[\\x00-\\x20]*\\z")


def trimmed_or_null(c: Column | str) -> Column:
    """ASCII spaces trimmed; an empty result becomes NULL; case kept."""
    t = trim_spaces(c)
    return F.when(t != "", t)
