"""Test PII detection and masking against reference regexes. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re
from collections import Counter

from pitchlog.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from pitchlog.llm.queries import personal_data_spans
from tests.llm.support import to_multiset, documents
from tests.support.compare import read_table_rows


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    valid_spans = (
        (kind, *match.span()) for kind, match in matches if PII_RULES[kind][1](match[0])
    )
    return sorted(valid_spans, key=lambda span: span[1])


def plainly_masked(text: str) -> str:
    parts, masked_end = [], 0
    for kind, start, end in plain_spans(text):
        if start >= masked_end:
            parts += [text[masked_end:start], f"<{kind.upper()}>"]
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]


def collect_pii_spans(spark, *texts: str) -> list[list[tuple]]:
    rows = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (span.kind, texts[row.doc_id][span.start : span.end], span.score)
            for span in row.spans
        ]
        for row in rows
    ]


def test_spans_and_masks_match_reference_on_random_text(spark):
    rng = random.Random(12)
    fragments = [*"@@..-+ (_aé𝄞\ufeff019", "255", "256", "0001", "a@b.c", "10.0.0.1"]
    fragments += ["4111 1111 1111 1111", "+1 555 010 9999"]
    texts = [
        "".join(rng.choices(fragments, k=size)) for size in [*range(40)] * 10 + [6000]
    ]
    docs_df = documents(spark, enumerate(texts))
    spans = {
        row.doc_id: [span[:3] for span in row.spans]
        for row in find_personal_data(docs_df, HIGH_CONFIDENCE_RECOGNIZERS).collect()
    }
    assert spans == dict(enumerate(map(plain_spans, texts)))
    masked_df = mask_personal_data(docs_df, HIGH_CONFIDENCE_RECOGNIZERS).select(
        "doc_id", "text"
    )
    assert dict(masked_df.collect()) == dict(enumerate(map(plainly_masked, texts)))


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN DE89370400440532013000": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN DE89370400440532013001": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.85)],
        "order 123-45-6789, SSN 666-45-6789": [("ssn", "123-45-6789", 0.65)],
        "serial 123-45-6789": [],
        "routing 111000025 or 111000026": [("routing_number", "111000025", 0.6)],
        "about 111000025": [],
        "Téléphone (555) 010-9999": [("local_phone", "(555) 010-9999", 0.65)],
        "(555) 010-9999" + " " * 50 + "phone": [],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    assert collect_pii_spans(spark, *cases) == list(cases.values())


def test_handles_long_repetitive_inputs_and_many_spans(spark):
    repetitive_texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "@ " + "a" * 300_000,
        "a@" + "b." * 100_000,
        "+1" + "(" * 300_000,
    ]
    assert list(
        map(len, collect_pii_spans(spark, *repetitive_texts, "é a@b.c " * 20_000))
    ) == [0, 0, 0, 1, 0, 20_000]


def test_edge_case_documents_and_empty_table(odd_documents, odd_rows, no_documents):
    assert to_multiset(find_personal_data(odd_documents), "doc_id", "spans") == Counter(
        (doc_id, ()) for doc_id, _ in odd_rows
    )
    assert to_multiset(mask_personal_data(odd_documents), "*") == to_multiset(
        odd_documents, "*"
    )
    assert (
        find_personal_data(no_documents).collect()
        == mask_personal_data(no_documents).collect()
        == []
    )


def test_sample_documents_match_reference_without_python_udfs_or_shuffle(
    spark, large_dir, capsys
):
    expected = Counter()
    for row in read_table_rows(large_dir, "documents"):
        spans = plain_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PII_RULES)
        expected[
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ] += 1
    result_df = personal_data_spans(spark, large_dir)
    assert to_multiset(result_df, "*") == expected
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
