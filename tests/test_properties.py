"""Property tests: tokenizers against a plain-Python Java split, codec round trips,
and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tests.test_text import _java_split
from tributary.functions.text import split_line

# Characters that exercise every rule: separators of each kind, digits
# (ASCII and not), letters, a no-break space and a line separator.
ALPHABET = [" ", "\t", "\n", "\x0b", "\f", "\r", ",", ";", "0", "7", "a", "Z", ".", "-",
            "\u00a0", "\u0663", "\u2028", "\u00e9"]
lines = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=30)

JAVA_PATTERNS = {
    "whitespace": r"[ \t\n\x0b\f\r]+",
    "digit_boundary": r"[ \t\n\x0b\f\r,;]+|(?<=[^0-9])(?=[0-9])|(?<=[0-9])(?=[^0-9])",
    "delimiters": r"[ \t\n\x0b\f\r,;]",
}

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(lines)
def test_tokenizers_match_java_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    cols = [split_line("line", mode).alias(mode) for mode in JAVA_PATTERNS]
    for text, row in zip(texts, df.select("line", *cols).collect()):
        assert row.line == text
        for mode, pattern in JAVA_PATTERNS.items():
            assert row[mode] == _java_split(text, pattern), (mode, text)


products = st.lists(st.tuples(st.integers(min_value=-2 ** 63, max_value=2 ** 63 - 1), st.text(max_size=8),
                              st.floats(allow_nan=False)), max_size=5)


# Pieces of JSON-like text, so random strings are often nearly valid.
JSON_PIECES = ["{", "}", "[", "]", '"a"', '"b"', '"]"', ":", ",", "1", "-2", "0.5", "true", "null",
               " ", "\n", "x", '"']
json_texts = st.lists(st.lists(st.sampled_from(JSON_PIECES), max_size=10).map("".join), min_size=1, max_size=40)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate member")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"{name} is not JSON")


def _one_json_value(text):
    """Python's strict reading: one JSON value, no duplicate members, no NaN."""
    try:
        json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_no_constants)
        return True
    except ValueError:
        return False
