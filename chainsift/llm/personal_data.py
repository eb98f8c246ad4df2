"""Finding and masking personal data in texts, with built-in functions alone and no shuffle.

For each kind, a regular expression proposes its leftmost matches that don't overlap, a validator
confirms or drops each, and the words around one raise or lower its score. Kinds are searched
independently, so spans of different kinds may overlap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from chainsift.llm.corpus import sanitize_text

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.25

# Words that say that a number nearby names a thing, or is made up.
_NEGATIVE_CONTEXT_WORDS = (
    "build|dummy|example|invoice|isbn|order|sample|serial|test|tracking|version"
)

# Cutting a string reads it from its start, so a text with spans is first split into pages.
_PAGE_CHARACTERS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however many lambdas of ``body`` use it."""
    return transform(array(value), body)[0]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _passes_mod_10(digits: Column, worth: Callable[[Column, Column], Column]) -> Column:
    """Whether the digits' worth, given their places from the right, adds up to a multiple of 10."""
    values = transform(split(reverse(digits), "").cast("array<int>"), worth)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def _make_luhn_validator(shortest: int, longest: int) -> Callable[[Column], Column]:
    def worth(digit: Column, place: Column) -> Column:
        return when((place % 2 == 0) | (digit == 9), digit).otherwise(2 * digit % 9)

    def valid(match: Column) -> Column:
        digits = _extract_digits(match)
        return when(
            length(digits).between(shortest, longest), _passes_mod_10(digits, worth)
        )

    return valid


def _is_valid_iban(match: Column) -> Column:
    """The IBAN check: with its first four characters last and letters from 10, it leaves 1."""
    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), substring(compact, 1, 4))
    values = transform(
        split(rotated, ""), lambda symbol: conv(symbol, 36, 10).cast("int")
    )
    remainder = aggregate(
        values,
        lit(0),
        lambda rest, value: (rest * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return (length(compact) >= 15) & (remainder == 1)


def _is_valid_routing_number(match: Column) -> Column:
    return _passes_mod_10(
        match, lambda digit, place: digit * get(lit([1, 7, 3]), place % 3)
    )


def _has_valid_octets(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _always_valid(_match: Column) -> Column:
    return lit(True)


@dataclass(frozen=True)
class PiiRecognizer:
    """A match for which ``valid`` is true starts with ``score``; ``context`` words support it.

    Every match of ``pattern`` must hold a digit or an @.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _with_number_boundaries(number: str) -> str:
    """A pattern that matches only where the number is no part of a longer one."""
    return rf"(?=[0-9(])(?<![\w+])(?<![0-9][ .-]){number}\b(?![ .-][0-9])"


# Lookbehinds and possessive repeats keep the search linear, and the stack flat, on long runs.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_IBAN = r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
_SHORT_CARD = _with_number_boundaries("[3-6](?:[ -]?[0-9]){12,14}")
_SSN = _with_number_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}")
_LOCAL_PHONE = _with_number_boundaries(
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
)

_UNISSUED_SSN = "^(?:000|666|9)|-00-|0000$"
_CARD_WORDS = "amex|card|carte|credit|debit|karte|kreditkarte|mastercard|tarjeta|visa"
_PHONE_WORDS = (
    "call|fax|mobile|móvil|phone|tel|tél|telefon|teléfono|telephone|téléphone"
)

# These are told by their form. No context takes them below the default threshold.
BASE_RECOGNIZERS = (
    PiiRecognizer(
        "email",
        _EMAIL,
        _always_valid,
        0.9,
        "contact|correo|courriel|email|kontakt|mail|mailto",
    ),
    PiiRecognizer("ip", _IP, _has_valid_octets, 0.75, "address|client|host|ip|login"),
    PiiRecognizer("card", _CARD, _make_luhn_validator(16, 19), 0.8, _CARD_WORDS),
    PiiRecognizer(
        "phone",
        _PHONE,
        lambda match: length(_extract_digits(match)).between(8, 15),
        0.8,
        _PHONE_WORDS,
    ),
)

# All but the first of the further kinds could be any number, and pass only with supporting words.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    PiiRecognizer(
        "iban", _IBAN, _is_valid_iban, 0.7, "account|bank|compte|cuenta|iban|konto"
    ),
    PiiRecognizer(
        "short_card", _SHORT_CARD, _make_luhn_validator(13, 15), 0.4, _CARD_WORDS
    ),
    PiiRecognizer(
        "routing_number",
        _with_number_boundaries("[0-9]{9}"),
        _is_valid_routing_number,
        0.3,
        "aba|routing",
    ),
    PiiRecognizer(
        "ssn",
        _SSN,
        lambda match: ~match.rlike(_UNISSUED_SSN),
        0.4,
        "social security|ssn",
    ),
    PiiRecognizer("local_phone", _LOCAL_PHONE, _always_valid, 0.3, _PHONE_WORDS),
)


def _prefix_scan(
    combine: Callable[[Column, Column], Column], values: Column, count: Column
) -> Column:
    """Sums or maxima so far, by doubling strides: appending would take quadratic time."""

    def widened(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            totals, lambda own, at: combine(own, zeroifnull(get(totals, at - stride)))
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, widened)


def _score(kind: PiiRecognizer, before: Column, after: Column) -> Column:
    reach = lit(_CONTEXT_CHARACTERS)
    around = concat_ws(" ", right(before, reach), left(after, reach))
    supported, doubted = (
        around.rlike(rf"(?iU)\b(?:{words})\b").cast("int")
        for words in (kind.context, _NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(
        least(kind.score + _SUPPORT * supported - _DOUBT * doubted, lit(1.0)), 2
    )


def _find_valid_matches(text: Column, kind: PiiRecognizer) -> Column:
    """The valid matches of one kind. Their places follow from the lengths of matches and gaps."""

    def placed(matches: Column, gaps: Column) -> Column:
        steps = transform(matches, lambda match, at: length(gaps[at]) + length(match))
        spans = transform(
            _prefix_scan(add, steps, size(matches)),
            lambda end, at: struct(
                lit(kind.name).alias("kind"),
                (end - length(matches[at])).alias("start"),
                end.alias("end"),
                _score(kind, gaps[at], gaps[at + 1]).alias("score"),
            ),
        )
        return F.filter(spans, lambda _, at: kind.valid(matches[at]))

    def located(matches: Column) -> Column:
        spans = _let(split(text, kind.pattern), lambda gaps: placed(matches, gaps))
        return when(exists(matches, kind.valid), spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return _let(regexp_extract_all(text, lit(kind.pattern), 0), located)


def detect_pii_spans(
    text: Column, kinds: Sequence[PiiRecognizer] = RECOGNIZERS, min_score: float = 0.5
) -> Column:
    """The ``kind``, ``start``, ``end`` and ``score`` of each span, by kind as given, then start.

    Places count code points from 0, and ends are exclusive. The context of a match reaches 40
    characters each way, but not past another match of its kind. A null text has no spans.
    """

    def search(bound: Column) -> Column:
        spans = concat(*(_find_valid_matches(bound, kind) for kind in kinds))
        likely = F.filter(spans, lambda span: span["score"] >= min_score)
        return when(bound.rlike("[0-9@]"), likely).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return _let(text, search)


def find_personal_data(
    docs: DataFrame,
    kinds: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """The ``doc_id`` and the ``personal_spans`` of every row, as ``spans``.

    A null or empty text has none, and a very long one is searched to its end. Rows with null or
    repeated ids are searched like any other. Further columns are ignored, and no rows give no rows.
    """
    return docs.select(
        "doc_id", detect_pii_spans(sanitize_text(), kinds, min_score).alias("spans")
    )


def _slice_pages(pages: Column, start: Column, end: Column) -> Column:
    first, last = ((place / _PAGE_CHARACTERS).cast("int") for place in (start, end))
    nearby = array_join(F.slice(pages, first + 1, last - first + 1), "")
    return substr(nearby, start % _PAGE_CHARACTERS + 1, end - start)


def _mask_spans(text: Column, spans: Column) -> Column:
    """What lies before each span and its mask, in turn. An empty span at the end adds the rest."""

    def cut(start: Column, end: Column, mask: Column) -> Column:
        order = start.alias("start"), (-end).alias("longest_first")
        return struct(*order, end.alias("end"), mask.alias("mask"))

    def joined(cuts: Column, reached: Column, pages: Column) -> Column:
        def piece(own: Column, at: Column) -> Column:
            since = zeroifnull(get(reached, at - 1))
            start = own["start"]
            return when(
                since <= start, concat(_slice_pages(pages, since, start), own["mask"])
            )

        return array_join(transform(cuts, piece), "")

    def applied(cuts: Column) -> Column:
        reached = _prefix_scan(greatest, cuts["end"], size(cuts))
        pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)
        both = struct(reached.alias("reached"), pages.alias("pages"))
        return _let(both, lambda known: joined(cuts, known["reached"], known["pages"]))

    masks = transform(
        spans, lambda s: cut(s["start"], s["end"], format_string("<%S>", s["kind"]))
    )
    ending = cut(length(text), length(text), lit(""))
    cuts = sort_array(concat(masks, array(ending)))
    return when(size(spans) > 0, _let(cuts, applied)).otherwise(text)


def mask_personal_data(
    docs: DataFrame,
    kinds: Sequence[PiiRecognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Every row, with a mask such as ``<EMAIL>`` in place of each of its ``personal_spans``.

    Spans that overlap share one mask: that of the first, of those the longest, and then the first
    by name. A null text stays null, an empty one empty, and a very long one is masked to its end.
    Repeated rows stay. No other column is read or changed, and no rows give no rows.
    """

    def masked(text: Column) -> Column:
        return _let(
            detect_pii_spans(text, kinds, min_score),
            lambda spans: _mask_spans(text, spans),
        )

    return docs.withColumn(
        "text", when(col("text").isNotNull(), _let(sanitize_text(), masked))
    )
