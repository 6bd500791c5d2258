"""Test category encoding against hand-checked code point and locale collation orders."""

import pytest

from basketcast.operators.catalog import encode_categories
from basketcast.sources.tables import create_local_table
from tests.support import collect_sorted_rows

COMPOSED = "\N{LATIN SMALL LETTER E WITH ACUTE}clair"
DECOMPOSED = "e\N{COMBINING ACUTE ACCENT}clair"

SORTED_BY_LOCALE = {
    None: [
        "Apple",
        "Banana",
        "Zest",
        "apple",
        "eclair",
        "egg",
        DECOMPOSED,
        "Äpfel",
        COMPOSED,
    ],
    "en": [
        "Äpfel",
        "apple",
        "Apple",
        "Banana",
        "eclair",
        DECOMPOSED,
        COMPOSED,
        "egg",
        "Zest",
    ],
    "sv": [
        "apple",
        "Apple",
        "Banana",
        "eclair",
        DECOMPOSED,
        COMPOSED,
        "egg",
        "Zest",
        "Äpfel",
    ],
    "en_CI": [
        "Äpfel",
        "Apple",
        "apple",
        "Banana",
        "eclair",
        DECOMPOSED,
        COMPOSED,
        "egg",
        "Zest",
    ],
}


@pytest.mark.parametrize("locale", SORTED_BY_LOCALE)
def test_encodes_accented_and_mixed_case_names_in_collation_order(
    spark, locale, either_route
):
    codes = [
        ("name", label, code) for code, label in enumerate(SORTED_BY_LOCALE[locale], 1)
    ] * 2
    codes += [("name", None, None), ("size", "large", 1), ("size", "small", 2)]
    expected_df = create_local_table(
        spark, codes, "column_name string, label string, code int"
    )
    assert collect_sorted_rows(
        encode_categories(expected_df.drop("code"), locale)
    ) == collect_sorted_rows(expected_df)
