"""Replace PII with keyed, format-preserving pseudonyms using only built-in Spark functions.

Each identifier is validated, encoded as a few integers in fixed ranges, and passed through a keyed
Feistel permutation of those ranges. Equal values therefore get the same pseudonym in every document,
regardless of punctuation, and distinct values of the same kind never collide. Pseudonyms have the same
length as their originals and pass the same validation. There is no shuffle and no mapping table to secure.

This is pseudonymisation, not anonymisation: it is reversible with the key, and frequencies remain visible.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    exists,
    expr,
    floor,
    format_string,
    greatest,
    instr,
    left,
    lit,
    lpad,
    month,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    year,
    zip_with,
)

_FEISTEL_ROUNDS = 10

# Each character is substituted within its own alphabet, preserving case.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_SYMBOLS = "".join(_ALPHABETS)

# The 73,049 days from 1900 to 2099, factored into two ranges.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RANGES = (17, 4297)
# Cycle walking takes up to this many steps squared. The rarest format class is 1 day in 41, so 1 in 10^17 needs more.
_MAX_CYCLE_WALK_STEPS = 40

# Maps an array of numbers and an array of their ranges to permuted numbers within the same ranges.
Permutation = Callable[[Column, Column], Column]


def pseudonymize(
    docs: DataFrame, key: str, kinds_column: str | None = "pii_kinds"
) -> DataFrame:
    """Pseudonymise the identifiers in ``text`` and list their kinds in ``kinds_column``, unless it is None.

    Supports payment cards, IBANs, US social security numbers, phone numbers, IPv4 addresses,
    dates from 1900 to 2099, e-mail addresses, access keys and secret assignments. Candidates that fail
    validation are left unchanged, but identifiers starting inside them are still detected. If two valid
    identifiers overlap, the first is replaced. Letters outside the Latin-1, basic Greek and Russian
    alphabets are also left unchanged, and the identifier's kind gets a ':partial' suffix.
    Null text stays null, with no kinds. Other columns are preserved unless ``kinds_column`` overwrites one.
    Duplicate rows get identical results, texts are never truncated, and empty input returns no rows.

    A digest of ``key`` is part of the query plan, so plans and event logs are as sensitive as the key.
    """
    if not key:
        raise ValueError("The pseudonym key must not be empty")
    # Match candidates with a lookahead so that they can overlap; only those that need no validation are
    # consumed. The leading space allows a split before a candidate at the very start of the text.
    pattern = rf"(?<![\p{{L}}\p{{N}}])(?=({'|'.join(kind.pattern for kind in _IDENTIFIER_KINDS)}))(?:{_ALWAYS_VALID_PATTERN})?"
    text = col("text")
    padded_text = concat(lit(" "), text)

    def rewrite_text(changes: Column) -> Column:
        unchanged = struct(text, array().cast("array<string>").alias("kinds"))
        any_valid = exists(changes, lambda change: change["kind"].isNotNull())
        return when(
            any_valid,
            _let(split(padded_text, pattern), partial(_apply_replacements, changes)),
        ).otherwise(unchanged)

    changes = transform(
        regexp_extract_all(padded_text, lit(pattern), 1),
        lambda value: _build_replacement(value, key),
    )
    report_columns = {kinds_column: text["kinds"]} if kinds_column else {}
    return docs.withColumn("text", _let(changes, rewrite_text)).withColumns(
        {**report_columns, "text": text["text"]}
    )


def feistel(key: str, numbers: Column, ranges: Column) -> Column:
    """Apply a keyed Feistel permutation to ``numbers``, where element ``i`` lies in ``[0, ranges[i])``.

    Rounds alternate between shifting the even and the odd positions by a keyed hash of the others.
    Each round is invertible, so there are no collisions and no cycle walking is needed.
    """
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(ranges: Column, state: Column, round_number: Column) -> Column:
        fixed_half = F.filter(state, lambda _, i: (i + round_number) % 2 == 1)
        seed = sha2(
            concat_ws(
                "|",
                key_digest,
                round_number,
                ranges.cast("string"),
                fixed_half.cast("string"),
            ),
            256,
        )

        def shift_element(seed: Column, value: Column, i: Column) -> Column:
            shift = conv(
                left(sha2(concat_ws("|", seed, i), 256), lit(15)), 16, 10
            ).cast("long")
            return when(
                (i + round_number) % 2 == 0, (value + shift) % ranges[i]
            ).otherwise(value)

        return _let(
            seed,
            lambda seed: transform(
                state, lambda value, i: shift_element(seed, value, i)
            ),
        )

    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    initial_state = numbers.cast("array<long>")
    return _let(
        ranges,
        lambda ranges: aggregate(
            rounds, initial_state, lambda state, n: apply_round(ranges, state, n)
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``; Spark does no subexpression elimination inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _build_replacement(value: Column, key: str) -> Column:
    """Return a struct of a candidate's ``kind`` (null if invalid), its pseudonym and the text the regex ``consumed``."""

    def try_kind(kind: _IdentifierKind) -> Column:
        pseudonym = kind.replace(value, partial(feistel, f"{kind.name}:{key}"))
        has_unsupported_chars = value.rlike(
            rf"[\p{{L}}\p{{N}}&&[^{_SYMBOLS}{_SYMBOLS.upper()}]]"
        )
        name = when(has_unsupported_chars, f"{kind.name}:partial").otherwise(kind.name)
        replacement = _let(
            pseudonym,
            lambda new_text: when(new_text.isNotNull(), build_struct(name, new_text)),
        )
        return when(value.rlike(f"^(?:{kind.pattern})$"), replacement)

    def build_struct(kind: Column, text: Column) -> Column:
        return struct(
            kind.alias("kind"), text.alias("text"), consumed.alias("consumed")
        )

    consumed = regexp_extract(value, f"^(?:{_ALWAYS_VALID_PATTERN})", 0)
    return coalesce(
        *map(try_kind, _IDENTIFIER_KINDS),
        build_struct(lit(None).cast("string"), lit("")),
    )


def _apply_replacements(changes: Column, gaps: Column) -> Column:
    """Return the rewritten ``text`` and the ``kinds`` replaced, given the ``gaps`` around the regex matches.

    Each candidate's segment extends to the next candidate. A left-to-right scan computes how many leading
    characters of each segment overlap an earlier pseudonym; a valid candidate is replaced only if none do.
    """

    def get_segment(i: Column) -> Column:
        return concat(changes[i]["consumed"], gaps[i + 1])

    def get_replaced_length(overlap: Column, i: Column) -> Column:
        return when(overlap == 0, F.length(changes[i]["text"])).otherwise(overlap)

    def accumulate_overlap(state: Column, i: Column) -> Column:
        # Accumulate the overlaps in a string, because appending to an array would copy it element by element.
        next_overlap = greatest(
            get_replaced_length(state["next"], i) - F.length(get_segment(i)), lit(0)
        )
        return struct(
            next_overlap.alias("next"),
            concat_ws(" ", state["all"], state["next"]).alias("all"),
        )

    def build_result(overlaps: Column) -> Column:
        def rewrite_segment(n: Column, i: Column) -> Column:
            return concat_ws(
                "",
                when(n == 0, changes[i]["text"]),
                substr(get_segment(i), get_replaced_length(n, i) + 1),
            )

        text = concat(
            substr(gaps[0], lit(2)),
            array_join(transform(overlaps, rewrite_segment), ""),
        )
        kinds = array_compact(F.filter(changes["kind"], lambda _, i: overlaps[i] == 0))
        return struct(text.alias("text"), kinds.alias("kinds"))

    initial_state = struct(lit(0).alias("next"), lit(None).cast("string").alias("all"))
    overlaps = aggregate(
        sequence(lit(0), size(changes) - 1), initial_state, accumulate_overlap
    )["all"]
    return _let(split(overlaps, " ").cast("array<int>"), build_result)


def _permute_characters(text: Column, permute: Permutation) -> Column:
    """Permute a text's letters and digits as a single value, keeping each within its alphabet."""
    charset = lit(_SYMBOLS + _SYMBOLS.upper())
    ranks = expr(
        f"array({', '.join(str(rank) for letters in _ALPHABETS for rank in range(len(letters)))})"
    )
    sizes = expr(
        f"array({', '.join(str(len(letters)) for letters in _ALPHABETS for _ in letters)})"
    )
    symbol_pattern = f"[{_SYMBOLS}{_SYMBOLS.upper()}]"

    def substitute(indices: Column) -> Column:
        def look_up(table: Column) -> Column:
            return transform(indices, lambda index: table[index % len(_SYMBOLS)])

        def to_char(index: Column, rank: Column) -> Column:
            return substr(
                charset,
                (index - ranks[index % len(_SYMBOLS)] + rank + 1).cast("int"),
                lit(1),
            )

        return zip_with(indices, permute(look_up(ranks), look_up(sizes)), to_char)

    indices = transform(
        regexp_extract_all(text, lit(symbol_pattern), 0),
        lambda char: instr(charset, char) - 1,
    )
    return _interleave(split(text, symbol_pattern), _let(indices, substitute))


def _interleave(gaps: Column, symbols: Column) -> Column:
    return array_join(
        zip_with(gaps, symbols, lambda gap, symbol: concat_ws("", gap, symbol)), ""
    )


def _preserve_separators(
    replace: Callable[[Column, Permutation], Column],
) -> Callable[[Column, Permutation], Column]:
    """Wrap ``replace`` to run on a value's digits and uppercase letters only, then restore the separators."""

    def wrapper(value: Column, permute: Permutation) -> Column:
        replaced = _let(
            regexp_replace(value, "[^0-9A-Z]", ""),
            lambda stripped: replace(stripped, permute),
        )
        return _interleave(split(value, "[0-9A-Z]"), split(replaced, ""))

    return wrapper


def _between(prefix: str, suffix: str = "") -> Callable[[Column, Permutation], Column]:
    """Return a function that permutes the part of a value between the ``prefix`` and ``suffix`` patterns."""

    def replace(value: Column, permute: Permutation) -> Column:
        before, middle, after = (
            regexp_extract(value, rf"(?s)^({prefix})(.*?)({suffix})\z", i)
            for i in (1, 2, 3)
        )
        return concat(before, _permute_characters(middle, permute), after)

    return replace


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _pseudonymize_card(digits: Column, permute: Permutation) -> Column:
    """Pseudonymise a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            ((10 - _luhn_remainder(concat(payload, lit("0")))) % 10).cast("string"),
        )

    payload = _between(".")(left(digits, F.length(digits) - 1), permute)
    return when(_luhn_remainder(digits) == 0, _let(payload, append_check_digit))


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""

    def mod97(account: Column, prefix: Column) -> Column:
        numbers = transform(
            split(concat(account, prefix), ""),
            lambda symbol: conv(symbol, 36, 10).cast("int"),
        )
        return aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n < 10, 10).otherwise(100) + n) % 97,
        )

    def format_iban(account: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - mod97(account, concat(country, lit("00"))),
            account,
        )

    country = left(value, lit(2))
    account = substr(value, lit(5))
    return when(
        mod97(account, left(value, lit(4))) == 1,
        _let(_permute_characters(account, permute), format_iban),
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymise an SSN. Valid areas are 1 to 899, excluding 666; group and serial numbers start at 1."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    numbers = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + when(parts[0] >= 665, 2).otherwise(1),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, _let(permute(numbers, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_nanp_phone(digits: Column, permute: Permutation) -> Column:
    """Pseudonymise a NANP number, permuting diallable area codes and exchanges (200+) separately from lower ones."""

    def select_by_range(code: Column, low: int, high: int) -> Column:
        return when(code < 200, low).otherwise(high)

    area, exchange, line = (
        substring(digits, *part).cast("int") for part in ((-10, 3), (-7, 3), (-4, 4))
    )
    min_area = select_by_range(area, 0, 200)
    min_exchange = select_by_range(exchange, 0, 200)
    ranges = array(
        select_by_range(area, 200, 800),
        select_by_range(exchange, 200, 800),
        lit(10_000),
    )
    country = left(digits, F.length(digits) - 10)
    return _let(
        permute(array(area - min_area, exchange - min_exchange, line), ranges),
        lambda parts: format_string(
            "%s%03d%03d%04d",
            country,
            parts[0] + min_area,
            parts[1] + min_exchange,
            parts[2],
        ),
    )


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def replace_octets(octets: Column) -> Column:
        numbers = transform(
            octets, lambda octet: octet - select_by_width(octet, 0, 10, 100)
        )
        permuted = permute(
            numbers,
            transform(octets, lambda octet: select_by_width(octet, 10, 90, 156)),
        )
        formatted = zip_with(
            octets,
            permuted,
            lambda octet, n: (n + select_by_width(octet, 0, 10, 100)).cast("string"),
        )
        return when(array_max(octets) < 256, array_join(formatted, "."))

    return _let(split(value, r"\.").cast("array<int>"), replace_octets)


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymise a date, parsed as YMD if the year is first, DMY if dotted or starting above 12, otherwise MDY."""

    def replace_date(parts: Column) -> Column:
        day_first = value.contains(".") | (parts[0].cast("int") > 12)
        field_order = (
            when(F.length(parts[0]) == 4, "ymd").when(day_first, "dmy").otherwise("mdy")
        )
        day = concat_ws(
            "-", *[parts[instr(field_order, field) - 1] for field in "ymd"]
        ).try_cast("date")

        def format_date(new_day: Column) -> Column:
            def format_field(field: Column, part: Column) -> Column:
                field_value = (
                    when(field == "y", year(new_day))
                    .when(field == "m", month(new_day))
                    .otherwise(F.day(new_day))
                )
                return lpad(field_value.cast("string"), F.length(part), "0")

            return _interleave(
                split(value, "[0-9]+"),
                zip_with(split(field_order, ""), parts, format_field),
            )

        return when(
            day.between(_FIRST_DAY, _LAST_DAY),
            _let(_let(day, partial(_permute_day, permute)), format_date),
        )

    return _let(split(value, "[-/.]"), replace_date)


def _permute_day(permute: Permutation, day: Column) -> Column:
    """Permute a date, cycle walking until the result round-trips through the same formats as the original.

    Cycle walking is itself a permutation, and a date gets the same pseudonym in every format.
    """

    def get_format_class(date_col: Column) -> Column:
        return array(month(date_col) < 10, F.day(date_col) < 10, F.day(date_col) <= 12)

    def walk_step(current: Column, _: Column) -> Column:
        day_offset = datediff(coalesce(current, day), lit(_FIRST_DAY))
        radix = _DAY_RANGES[1]
        candidate = _let(
            permute(
                array(floor(day_offset / radix), day_offset % radix),
                lit(list(_DAY_RANGES)),
            ),
            lambda permuted: date_add(
                lit(_FIRST_DAY), (permuted[0] * radix + permuted[1]).cast("int")
            ),
        )
        return when(
            get_format_class(current) == get_format_class(day), current
        ).otherwise(candidate)

    def walk_batch(current: Column, _: Column) -> Column:
        return when(
            get_format_class(current) == get_format_class(day), current
        ).otherwise(aggregate(steps, current, walk_step))

    steps = sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS))
    return aggregate(steps, lit(None).cast("date"), walk_batch)


class _IdentifierKind(NamedTuple):
    name: str
    pattern: str
    replace: Callable[[Column, Permutation], Column]


def _with_number_boundaries(pattern: str) -> str:
    """Add lookarounds so that ``pattern`` cannot match inside a word or a longer decimal number."""
    return rf"(?=[0-9+(])(?<!\d\.)(?:{pattern})(?![\p{{L}}\p{{N}}]|\.\d)"


# A country code or parenthesised area code identifies a phone number; without either, the number must be diallable.
_PREFIXED_PHONE_PATTERN = (
    r"\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
)
_BARE_PHONE_PATTERN = r"[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}"
_SLASH_OR_DOT_DATE_PATTERN = r"\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?|\d\d\.\d\d\.\d{4}"
_OCTET_PATTERN = r"(?:0|[1-9]\d{0,2})"
# After a colon, require a quote or a digit to distinguish a secret from ordinary prose.
_SECRET_PREFIX_PATTERN = r"""(?i:password|passwd|secret|token|api[_-]?key)["']?(?: ?= ?["']?|: ?(?:["']|(?=[^\s"',;&]{0,64}\d)))"""
_SECRET_ASSIGNMENT_PATTERN = _SECRET_PREFIX_PATTERN + r"""[^\s"',;&]{8,}+"""
_EMAIL_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
_ALWAYS_VALID_PATTERN = f"{_EMAIL_PATTERN}|{_SECRET_ASSIGNMENT_PATTERN}"

# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build a regex for IBANs, compact or in groups of four. Per-country lengths avoid matching the next word."""
    country_patterns = []
    for length, countries in IBAN_COUNTRIES.items():
        last_group = f" [A-Z0-9]{{{length % 4}}}" if length % 4 else ""
        country_patterns.append(
            rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{length // 4 - 1}}}{last_group}"
        )
    fallback_pattern = (
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


_IDENTIFIER_KINDS = (
    _IdentifierKind("email", _EMAIL_PATTERN, _between("", r"\.[A-Za-z]+")),
    _IdentifierKind(
        "card",
        _with_number_boundaries(
            r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})|\d{16}"
        ),
        _preserve_separators(_pseudonymize_card),
    ),
    _IdentifierKind("iban", _iban_pattern(), _preserve_separators(_pseudonymize_iban)),
    _IdentifierKind(
        "ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    _IdentifierKind(
        "phone",
        _with_number_boundaries(f"{_PREFIXED_PHONE_PATTERN}|{_BARE_PHONE_PATTERN}"),
        _preserve_separators(_pseudonymize_nanp_phone),
    ),
    _IdentifierKind(
        "phone",
        _with_number_boundaries(r"\+[2-9](?:[ -]?\d){7,14}"),
        _preserve_separators(_between("..")),
    ),
    _IdentifierKind(
        "ip",
        _with_number_boundaries(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"),
        _pseudonymize_ip_address,
    ),
    _IdentifierKind(
        "date",
        rf"\d{{4}}-\d\d-\d\d(?!\d)|{_with_number_boundaries(_SLASH_OR_DOT_DATE_PATTERN)}",
        _pseudonymize_date,
    ),
    _IdentifierKind("secret", r"AKIA[A-Z0-9]{16}\b", _between("AKIA")),
    _IdentifierKind(
        "secret", _SECRET_ASSIGNMENT_PATTERN, _between(_SECRET_PREFIX_PATTERN)
    ),
)
