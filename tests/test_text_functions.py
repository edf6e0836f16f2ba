"""Trimming and splitting end at the very end of a text, not before a final line break."""

from __future__ import annotations

import pytest

from clickloom.functions.text import split_words, strip_control


@pytest.mark.parametrize("line,words", [
    ("foo \r", ["foo", "\r"]),
    ("foo \n", ["foo", "\n"]),
    ("  \r", ["", "", "\r"]),
    ("foo \u2028", ["foo", "\u2028"]),
    ("a  b  ", ["a", "", "b"]),
    ("   ", []),
    ("", [""]),
    (None, None),
])
def test_split_words(spark, line, words):
    assert spark.createDataFrame([(line,)], "line string").select(split_words("line")).first()[0] == words


@pytest.mark.parametrize("field,kept", [
    (" a \u2028", "a \u2028"), ("\t a b \x85", "a b \x85"), (" a \r\n", "a"), (" \n", ""), (None, None),
])
def test_strip_control(spark, field, kept):
    assert spark.createDataFrame([(field,)], "field string").select(strip_control("field")).first()[0] == kept
