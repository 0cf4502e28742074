"""Test license scanning on synthetic documents containing verbatim and altered license texts."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlog.llm.license_templates import default_templates
from pitchlog.llm.licenses import MIN_COVERAGE, TemplateIndex, align, scan_licenses
from pitchlog.llm.queries import document_licenses
from tests.llm.support import LONG_TEXT, PROSE, to_multiset, documents
from tests.support.compare import read_table_rows

TEMPLATES = default_templates()
MIT_TEXT = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
WORDS = st.lists(st.integers(0, 3), max_size=12)


def scan(*texts: str) -> list[list[tuple]]:
    return TemplateIndex(TEMPLATES, MIN_COVERAGE).scan(pa.array(texts))


@settings(deadline=None)
@given(template=WORDS, text=WORDS, low=st.integers(-12, 3), width=st.integers(0, 24))
def test_banded_alignment_score_matches_reference_matrix(template, text, low, width):
    scores = {}
    for row, template_word in enumerate(template):
        for column, text_word in enumerate(text):
            if low <= column - row <= low + width:
                diagonal_score = scores.get((row - 1, column - 1), 0) + (
                    2 if template_word == text_word else -1
                )
                gap_score = (
                    max(
                        scores.get((row - 1, column), 0),
                        scores.get((row, column - 1), 0),
                    )
                    - 1
                )
                scores[row, column] = max(0, diagonal_score, gap_score)
    assert align(template, text, low, low + width).score == max(
        scores.values(), default=0
    )


def test_locates_each_template_and_distinguishes_similar_licenses():
    actual = scan(*(f"Größe 𝄞 {text.upper()} {PROSE}" for _, text in TEMPLATES))
    assert actual == [
        [(name, 8, 8 + len(text.rstrip("./")), 1.0)] for name, text in TEMPLATES
    ]


def test_reports_coverage_of_altered_text_and_ignores_fragments():
    words = re.findall(r"\w+", MIT_TEXT)
    altered_positions = random.Random(9).sample(range(3, len(words) - 3), 9)
    altered_words = [
        "zz yy" if position in altered_positions else word
        for position, word in enumerate(words)
    ]
    altered_words[altered_positions[0]] = ""
    text = " * ".join(altered_words)
    expected = [("MIT", 0, len(text), (len(words) - 9) / len(words))]
    assert scan(text, MIT_TEXT[:200], "Released under the Other License") == [
        expected,
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("name", "opening_ends", "text_ends"),
    [
        ("BSD-2-Clause", "with the distribution", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "prior written permission", "POSSIBILITY OF SUCH DAMAGE"),
        ("ISC", "appear in all copies", "PERFORMANCE OF THIS SOFTWARE"),
        ("MIT", "portions of the Software", "DEALINGS IN THE SOFTWARE"),
        ("Unlicense", "by any means", "unlicense.org"),
    ],
)
def test_short_license_coverage_is_relative_to_full_text(name, opening_ends, text_ends):
    full_text = max((text for spdx, text in TEMPLATES if spdx == name), key=len).rstrip(
        "./"
    )
    assert full_text.endswith(text_ends)
    split_index = full_text.index(opening_ends) + len(opening_ends)
    for prefix in (
        full_text,
        full_text[:split_index],
        full_text[: full_text.index(" ", split_index + 10)],
    ):
        coverage = len(re.findall(r"\w+", prefix)) / len(re.findall(r"\w+", full_text))
        assert scan(f"{prefix} {PROSE}") == [[(name, 0, len(prefix), coverage)]]
    assert scan(full_text[split_index:]) == [[]]


def test_finds_all_adjacent_notices():
    (matches,) = scan(
        "All rights reserved. " * 500 + "é Released under the MIT License. " * 50
    )
    assert [start for _, start, _, _ in matches] == [
        *range(0, 10_500, 21),
        *range(10_502, 12_200, 34),
    ]


def test_custom_templates_and_edge_case_documents(spark, odd_rows, no_documents):
    rows = [*odd_rows, (8, f"{LONG_TEXT} for our eyes only")]
    actual = to_multiset(
        scan_licenses(documents(spark, rows), [("Ours", "For our eyes only")]),
        "doc_id",
        "matches",
    )
    assert actual.total() == len(rows)
    assert [row for row in actual if row[1]] == [
        (8, (("Ours", len(LONG_TEXT) + 1, len(LONG_TEXT) + 18, 1.0),))
    ]
    assert scan_licenses(no_documents).collect() == []


def test_sample_documents(spark, large_dir):
    license_phrases = {
        "Apache-2.0": "licensed under the apache license version 2 0",
        "CC-BY-NC-4.0": "licensed under cc by nc 4 0",
        "GPL-3.0": "licensed under the gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    normalized_texts = {
        row["doc_id"]: re.sub(r"\W+", " ", row["text"].lower())
        for row in read_table_rows(large_dir, "documents")
    }
    expected = {
        doc_id: ",".join(
            name for name in license_phrases if license_phrases[name] in text
        )
        for doc_id, text in normalized_texts.items()
    }
    assert (
        dict(document_licenses(spark, large_dir).select("doc_id", "licenses").collect())
        == expected
    )
