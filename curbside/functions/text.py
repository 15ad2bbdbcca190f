"""String cleansing expressions shared by the staging models.

Every helper returns a native Spark ``Column`` so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail shape accepted by the loyalty and franchise feeds: local part of
# letters, digits or ._%+-, one at-sign, a domain of letters, digits or .-,
# a dot and a top-level domain of two or more letters. ``\z`` anchors at the
# true end so a trailing newline fails.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# A word for title casing is a run of letters and digits; any other run is a
# separator that starts a new word.
_WORD_OR_SEPARATOR = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"


def norm(c: Column | str) -> Column:
    """Upper case of the value with leading and trailing spaces removed."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, with an empty result turned into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only spaces."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def title_words(c: Column | str) -> Column:
    """Title case where every non-alphanumeric character starts a new word.

    ``'winston-SALEM'`` becomes ``'Winston-Salem'``; Spark's ``initcap`` alone
    only breaks words at spaces.
    """
    parts = F.regexp_extract_all(F.trim(_col(c)), F.lit(_WORD_OR_SEPARATOR), 1)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(parts, F.initcap), ""))


def full_name(first: Column | str, last: Column | str) -> Column:
    """``norm(first) + ' ' + norm(last)`` with NULL parts as empty text."""
    return F.concat(
        F.coalesce(norm(first), F.lit("")), F.lit(" "), F.coalesce(norm(last), F.lit(""))
    )


def valid_email(c: Column | str) -> Column:
    """True when the untrimmed value has the accepted e-mail shape."""
    return F.coalesce(_col(c).rlike(EMAIL_PATTERN), F.lit(False))


def clean_email(c: Column | str) -> Column:
    """Lower-cased trimmed e-mail when valid, else NULL."""
    return F.when(valid_email(c), F.lower(F.trim(_col(c))))


def clean_phone(c: Column | str) -> Column:
    """Trimmed phone number keeping only digits and '+'."""
    return F.regexp_replace(F.trim(_col(c)), r"[^0-9+]", "")


def contains_any(c: Column | str, words: Sequence[str]) -> Column:
    """True when any of the words occurs anywhere in the value."""
    cond = F.lit(False)
    for w in words:
        cond = cond | _col(c).contains(w)
    return F.coalesce(cond, F.lit(False))


def map_synonyms(
    value: Column, synonyms: Mapping[str, Sequence[str]], default: Column | str | None
) -> Column:
    """First matching label whose synonym list holds ``value``; else ``default``.

    ``default`` may be a column (pass the value through) or a fixed label.
    """
    out = None
    for label, words in synonyms.items():
        cond = value.isin(list(words))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is None:
        return out
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if out is None else out.otherwise(fallback)


def json_object(c: Column | str, fields: str) -> Column:
    """The fields of a text that is one JSON object and nothing else, or NULL.

    The parser stops at the end of a first object. Read as the only element of an
    array, the text must also end there, unless its own bracket ends the array.
    """
    found = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), f"array<struct<{fields}>>")
    return F.when((F.size(found) == 1) & is_json_object(c), found[0])


def is_json_object(c: Column | str) -> Column:
    """Whether a text is one JSON object and nothing else; false for NULL.

    It must parse both as the only element of an array and as the only value of an
    object, since text behind it could end one of them early but not both.
    """
    element = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<map<string,string>>")
    value = F.from_json(F.concat(F.lit('{"k":'), _col(c), F.lit("}")), "k map<string,string>")["k"]
    alone = (F.size(element) == 1) & element[0].isNotNull() & value.isNotNull()
    return F.coalesce(alone, F.lit(False))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
