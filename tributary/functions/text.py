"""Line tokenizers with the semantics of Java's ``String.split(regex)``.

Spark's ``split`` uses Java regular expressions, so ``\\s`` means exactly
space, tab, newline, vertical tab, form feed and carriage return (not
U+00A0), and ``\\d`` means ASCII digits. It differs from ``String.split`` in
two places, which these expressions correct:

* ``String.split`` drops trailing empty tokens. We strip the trailing
  separators from the line before splitting, so none arise.
* An empty line gives one empty token, and a line of only separators gives
  none.

Everything stays a built-in expression, evaluated in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators, as Java regular expressions.
WHITESPACE_RUN = r"\s+"
SEPARATOR_RUN_OR_DIGIT_BOUNDARY = r"[\s,;]+|(?<=\D)(?=\d)|(?<=\d)(?=\D)"
SINGLE_DELIMITER = r"[\s,;]"

# Trailing separators removed before splitting, character by character, so long runs of them cost no more than text.
TRAILING_WHITESPACE = " \t\n\v\f\r"
TRAILING_DELIMITERS = TRAILING_WHITESPACE + ",;"

# A token that parses as a number: a run of ASCII digits, or NaN / Infinity
# spelled exactly, optionally signed.
NUMBER = r"^(?:[0-9]+|[+-]?(?:NaN|Infinity))\z"

MODES = {
    "whitespace": (WHITESPACE_RUN, TRAILING_WHITESPACE),
    "digit_boundary": (SEPARATOR_RUN_OR_DIGIT_BOUNDARY, TRAILING_DELIMITERS),
    "delimiters": (SINGLE_DELIMITER, TRAILING_DELIMITERS),
}


def split_line(line: Column | str, mode: str = "whitespace") -> Column:
    """The tokens of a line as an array, in order, empty tokens included."""
    pattern, trailing = MODES[mode]
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line, F.lit(trailing))
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def non_empty(tokens: Column) -> Column:
    """The array without its empty tokens."""
    return F.filter(tokens, lambda t: t != "")


def is_number(token: Column | str) -> Column:
    """True for a token that is a number (see ``NUMBER``)."""
    token = F.col(token) if isinstance(token, str) else token
    return token.rlike(NUMBER)
