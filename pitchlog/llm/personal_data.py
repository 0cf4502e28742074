"""PII detection and masking using only built-in column expressions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower the
score. All processing is per row, so there is no shuffle, and the cost stays close to linear in the text length
regardless of the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.functions.reuse import bind

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

_BLOCK_SIZE = 256


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _fold_digits(
    digits: Column, step: Callable[[Column, Column, Column], Column]
) -> Column:
    """Fold ``step(acc, digit, position)`` over a digit string, with an initial value of 0. Positions are 1-based."""
    return bind(
        digits,
        lambda text: F.aggregate(
            F.sequence(F.lit(1), F.length(text)),
            F.lit(0),
            lambda acc, pos: step(acc, F.substring(text, pos, 1).cast("int"), pos),
        ),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_step(acc: Column, digit: Column, pos: Column) -> Column:
        return acc + F.when(pos % 2 == 1, digit).when(digit < 5, 2 * digit).otherwise(
            2 * digit - 9
        )

    return F.when(
        F.length(_extract_digits(value)).between(12, 19),
        _fold_digits(F.reverse(_extract_digits(value)), luhn_step) % 10 == 0,
    )


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end, map A-Z to 10-35, expect 1 mod 97."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10)
    )
    return (
        _fold_digits(
            F.array_join(numbers, ""),
            lambda remainder, digit, _: (10 * remainder + digit) % 97,
        )
        == 1
    )


def _is_routing_number(value: Column) -> Column:
    """Validate the ABA checksum: the digits, with repeating weights 3, 7 and 1, must sum to a multiple of 10."""
    return (
        _fold_digits(
            value,
            lambda acc, digit, pos: acc + digit * F.get(F.lit([1, 3, 7]), pos % 3),
        )
        % 10
        == 0
    )


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. Texts that do not match the cheap ``trigger`` prefilter regex are skipped."""

    kind: str
    pattern: str
    score: float
    supporting_words: str
    doubting_words: str = "example|sample|dummy"
    is_valid: Callable[[Column], Column] = F.isnotnull
    trigger: str = "[0-9]"


# The patterns use lookbehinds and possessive quantifiers to avoid quadratic time and stack overflows on long runs.
# These four score high enough to pass ``MIN_SCORE`` regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supporting_words="e-?mail|contact|write|courriel|correo",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.7,
        supporting_words="ip|address|host|server|client",
        doubting_words="version|release|section",
        is_valid=_is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.8,
        supporting_words="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        doubting_words="isbn|order|invoice|tracking",
        is_valid=_is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        supporting_words="phone|telephone|tel|mobile|call|fax|telefon|téléphone|teléfono",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Recognizers with a base score below ``MIN_SCORE`` need a positive context word nearby.
ADDITIONAL_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)(?!\w)",
        score=0.8,
        supporting_words="iban|bank|account|konto|compte|cuenta",
        is_valid=_is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        supporting_words="ssn|social security",
        doubting_words="order|part|serial|invoice",
        is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w.+-].)[0-9]{8}(?![\w-])",
        score=0.25,
        supporting_words="routing|aba",
        is_valid=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9)][ .-].)[0-9]{1,4}+\)?+(?:[ ./-][0-9]{2,8}+){1,4}+(?!\w)",
        score=0.3,
        supporting_words="phone|telephone|tel|mobile|call|fax|telefon|téléphone|teléfono",
        is_valid=lambda value: F.length(_extract_digits(value)).between(9, 11),
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + ADDITIONAL_RECOGNIZERS


def _with_prefix_aggregate(
    values: Column,
    combine: Callable[[Column, Column], Column],
    body: Callable[[Callable[[Column], Column]], Column],
) -> Column:
    """Return ``body(prefix)``. ``prefix(n)`` folds the first n ``values`` from 0, using block totals to save steps."""

    def fold(items: Column, start: Column | int, length: Column | int) -> Column:
        return F.aggregate(
            F.slice(items, start, length),
            F.lit(0),
            lambda acc, item: combine(acc, item),
        )

    def with_totals(items: Column, totals: Column) -> Column:
        return body(
            lambda n: combine(
                fold(totals, 1, (n / _BLOCK_SIZE).cast("int")),
                fold(items, n - n % _BLOCK_SIZE + 1, n % _BLOCK_SIZE),
            )
        )

    def with_items(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        totals = F.transform(
            block_starts, lambda start: fold(items, start, _BLOCK_SIZE)
        )
        return bind(totals, lambda bound_totals: with_totals(items, bound_totals))

    return bind(values, with_items)


def _score_spans(
    recognizer: Recognizer, priority: int, matches: Column, gaps: Column
) -> Column:
    """Build a scored span per match from the text ``gaps`` around the matches. Invalid matches get a null score."""

    def score_match(index: Column) -> Column:
        context_size = F.lit(CONTEXT_CHARACTERS)
        before = F.concat_ws(
            "", F.get(gaps, index - 1), F.get(matches, index - 1), F.get(gaps, index)
        )
        context = F.concat_ws(
            " ",
            F.right(before, context_size),
            F.left(F.get(gaps, index + 1), context_size),
        )
        has_positive, has_negative = (
            context.rlike(rf"(?iU)\b(?:{words})s?\b").cast("int")
            for words in (recognizer.supporting_words, recognizer.doubting_words)
        )
        return F.round(
            F.least(
                recognizer.score
                + POSITIVE_CONTEXT_BONUS * has_positive
                - NEGATIVE_CONTEXT_PENALTY * has_negative,
                F.lit(1.0),
            ),
            2,
        )

    def build_span(match: Column, index: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match)).alias("start"),
            F.lit(priority).alias("priority"),
            end.alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.when(recognizer.is_valid(match), score_match(index)).alias("score"),
        )

    def build_spans(prefix_sum: Callable[[Column], Column]) -> Column:
        return F.transform(
            matches,
            lambda match, i: bind(
                prefix_sum(i + 1), lambda end: build_span(match, i, end)
            ),
        )

    segment_lengths = F.transform(
        matches, lambda match, index: F.length(F.get(gaps, index)) + F.length(match)
    )
    return _with_prefix_aggregate(
        segment_lengths, lambda acc, length: acc + length, build_spans
    )


def _find_candidate_spans(
    recognizer: Recognizer, priority: int, text: Column
) -> Column:
    """Return the recognizer's candidate spans in the text, or null if there are none."""

    def to_spans(matches: Column) -> Column:
        spans = bind(
            F.split(text, recognizer.pattern),
            lambda gaps: _score_spans(recognizer, priority, matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans)

    return bind(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), to_spans)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return confirmed PII spans as structs of ``kind``, ``start``, ``end`` and ``score``; empty for a null text.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are sorted by start, then by recognizer
    order. Spans of the same kind never overlap, and a match that fails validation is not rescanned.
    """
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))

    def find_candidates(triggered: Column) -> Column:
        span_arrays = (
            F.when(
                triggered[triggers.index(recognizer.trigger)],
                _find_candidate_spans(recognizer, priority, text),
            )
            for priority, recognizer in enumerate(recognizers)
        )
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    candidates = bind(
        F.array(*(text.rlike(trigger) for trigger in triggers)), find_candidates
    )
    confirmed = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        confirmed, lambda span: F.struct(*(span[name].alias(name) for name in fields))
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    def build_masked_text(
        utf32: Column, prefix_max: Callable[[Column], Column]
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, previous_end: Column) -> Column:
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), mask),
            )

        segments = F.transform(
            spans,
            lambda span, i: bind(prefix_max(i), lambda end: build_segment(span, end)),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(spans["end"]), F.length(text)),
        )

    # UTF-32 is fixed-width, which allows random access by code point offset.
    return bind(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: _with_prefix_aggregate(
            spans["end"],
            F.greatest,
            lambda prefix_max: build_masked_text(utf32, prefix_max),
        ),
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the result of ``detect_pii_spans`` on ``text``, for each input row.

    Null and empty texts have no spans. Rows with a null or duplicate id are processed independently. Empty input
    returns no rows, and other columns are ignored.
    """
    spans = detect_pii_spans(F.col("text"), recognizers, min_score)
    # The explode stops downstream projections and filters from re-evaluating the detection expression.
    return documents.select("doc_id", F.explode_outer(F.array(spans)).alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one mask, named after the first. Null texts and texts without spans are unchanged.
    """
    text = F.col("text")
    spans = detect_pii_spans(text, recognizers, min_score)
    masked = bind(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return documents.withColumn("text", masked)
