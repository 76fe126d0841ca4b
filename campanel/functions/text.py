"""Text cleaning, tokenization and matching. All regex patterns run in time linear in the input length."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column, common_values: Sequence[str] = ()) -> Column:
    """Trim leading and trailing Unicode whitespace.

    `common_values` lists frequent, already trimmed values for a fast path: comparing is much cheaper than trimming.
    """
    stripped = btrim(text, lit(WHITESPACE))
    return (
        when(text.isin(*common_values), text).otherwise(stripped)
        if common_values
        else stripped
    )


def last_token(text: Column) -> Column:
    """Return the last whitespace-delimited token, or null for blank text."""
    return _null_if_empty(regexp_extract(text, r"(?sU)\A(?:.*\s)?(\S++)\s*+\z", 1))


def drop_last_tokens(text: Column, count: int) -> Column:
    """Drop the last `count` tokens, always keeping at least the first token. Return null for blank text."""
    pattern = rf"(?sU)\A(?:(.*\S)(?:\s++\S++){{{count}}}\s*+|\s*+(\S*+).*)\z"
    return _null_if_empty(regexp_replace(text, pattern, "$1$2"))


def parse_whole_number(text: Column) -> Column:
    """Parse up to nine digits with an optional zero fraction such as '.0' as an integer; otherwise return null."""
    return regexp_extract(text, r"\A([0-9]{1,9})(?:\.0*+)?\z", 1).try_cast("int")


def strict_cast(text: Column, data_type: str, label: str) -> Column:
    """Cast text to `data_type`. An invalid value fails the job with an error message that includes `label`."""
    error_message = concat(lit(f"{label} is not a valid {data_type}: "), text)
    # Try the cast first so that `text` is evaluated only once for valid values.
    return coalesce(
        text.try_cast(data_type), when(text.isNotNull(), raise_error(error_message))
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings (case-sensitive). Return null for null text."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def extract_words_containing(text: Column, substrings: Sequence[str]) -> Column:
    """Extract words containing any substring, preserving order and duplicates. Words and substrings are letters only."""
    pattern = rf"(?<!\p{{L}})\p{{L}}*?{_regex_alternation(substrings)}\p{{L}}*+"
    return when(
        contains_any(text, substrings), regexp_extract_all(text, lit(pattern), 0)
    )


def mask_words(text: Column, words: Sequence[str]) -> Column:
    """Replace each word (sequence of letters) in `words` with an underscore, ignoring case."""
    return (
        regexp_replace(
            text, rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?!\p{{L}})", "_"
        )
        if words
        else text
    )


def mask_words_except(text: Column, words: Sequence[str]) -> Column:
    """Replace each word (sequence of letters) not in `words` with an underscore, ignoring case."""
    return regexp_replace(
        text,
        rf"(?iu)(?<!\p{{L}})(?!{_regex_alternation(words)}(?!\p{{L}}))\p{{L}}++",
        "_",
    )


def name_key(name: Column, stop_words: Iterable[str]) -> Column:
    """Normalize a name to space-separated lowercase alphanumeric tokens without `stop_words`; null if none remain."""
    tokens = regexp_extract_all(lower(name), lit(r"[\p{L}\p{Nd}]+"), 0)
    return _null_if_empty(array_join(reduce(array_remove, stop_words, tokens), " "))


def recode(
    label: Column, codes: Mapping[str, str], otherwise: Column | None = None
) -> Column:
    """Map labels to codes. Unmapped labels fall back to `otherwise`, which defaults to null."""
    (first_label, first_code), *remaining = codes.items()
    case_expr = when(label == first_label, first_code)
    for other_label, code in remaining:
        case_expr = case_expr.when(label == other_label, code)
    return case_expr.otherwise(otherwise)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in input order. Null conditions count as false."""
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")


def _regex_alternation(terms: Sequence[str]) -> str:
    if not all(term.isalpha() for term in terms):
        raise ValueError(f"only letters can be part of a word: {list(terms)}")
    return f"(?:{'|'.join(terms)})"


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
