"""PII formats: detection patterns, validation rules and format-preserving pseudonymization."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    floor,
    format_string,
    get,
    greatest,
    instr,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from tallymark.llm.expressions import let, matches, int_array_literal, replace_matches

Permute = Callable[[Column, Column], Column]

# Public IPv6 addresses have eight groups of 16 bits, the first from 2000 to 3fff.
_IPV6_FIRST = 0x2000
_IPV6_BASES = [0x2000] + [0x10000] * 7
# Social security numbers: areas 001 to 899 except 666, groups 01 to 99, serials 0001 to 9999.
_SSN_BASES, _UNUSED_AREA = [898, 99, 9999], 666
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|CY|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW",
    31: "MT",
}

# Calling codes by the (min, max) number of digits in a national phone number.
_PHONE_LENGTHS = {
    (8, 8): "45|47|65|852",
    (9, 9): "27|31|33|34|40|41|48|56|61|351|380|420|421",
    (10, 10): "1|7|30|44|52|57|90|91",
    (8, 9): "32|36|66|971|972",
    (9, 10): "81|84|92",
    (10, 11): "54|55|86",
}
_OTHER_PHONE_LENGTH = (7, 13)
# Match the one- and two-digit calling codes first, then fall back to three digits.
_CALLING_CODE = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# A character is replaced by one from the same code point range: digits, then Latin, Greek and
# Cyrillic letters in both cases, Hebrew, Arabic, Devanagari, and scripts written without spaces.
_ALPHABETS = "09 az AZ àö ÀÖ øþ ØÞ Āɏ αρ ΑΡ σω ΣΩ ая АЯ ѐџ ЀЏ את ءغ في अह".split()
_UNSPACED_ALPHABETS = "กฮ ぁゖ ァヺ 一鿿 가힣".split()
_MONTHS = "January February March April May June July August September October November December"
# Dates span 1900 to 2099, in four-year cycles that start with a leap year (except for 1900).
_FIRST_YEAR, _CYCLES = 1900, 50


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: its ``shape`` regex and a ``pseudonym`` function that returns null if invalid.

    ``is_certain`` marks formats with few false positives, such as those with a checksum.
    """

    name: str
    shape: str
    pseudonym: Callable[[Column, Permute], Column]
    is_certain: bool = False


def _numbers(text: Column, pattern: str = "[0-9]") -> Column:
    return matches(text, pattern).cast("array<long>")


def _to_regex_ranges(alphabets: list[str]) -> str:
    return "".join(map("-".join, alphabets))


def _pseudonymize_characters(text: Column, keyed: Permute) -> Column:
    """Permute each letter and digit within its alphabet, preserving case and punctuation."""
    alphabets = sorted(_ALPHABETS + _UNSPACED_ALPHABETS)
    starts = int_array_literal([ord(first) for first, _ in alphabets])
    sizes = int_array_literal([ord(last) - ord(first) + 1 for first, last in alphabets])

    def find_alphabet(code_point: Column) -> Column:
        return size(F.filter(starts, lambda start: start <= code_point)) - 1

    def to_character(alphabet_id: Column, digit: Column) -> Column:
        return decode(
            unhex(lpad(F.hex(starts[alphabet_id] + digit), 4, "0")), "UTF-16BE"
        )

    def permute_characters(code_points: Column, alphabet_ids: Column) -> Column:
        digits = zip_with(
            code_points, alphabet_ids, lambda code_point, i: code_point - starts[i]
        )
        return zip_with(
            alphabet_ids,
            keyed(digits, transform(alphabet_ids, lambda i: sizes[i])),
            to_character,
        )

    char_pattern = f"[{_to_regex_ranges(alphabets)}]"
    replacements = let(
        transform(matches(text, char_pattern), lambda character: F.ascii(character)),
        lambda code_points: let(
            transform(code_points, find_alphabet),
            lambda ids: permute_characters(code_points, ids),
        ),
    )
    return replace_matches(text, char_pattern, replacements)


def _pseudonymize_email(value: Column, keyed: Permute) -> Column:
    """Preserve only the top-level domain, since the rest of a domain can identify a person."""
    name, tld = (regexp_extract(value, r"^(.*)(\..*)$", group) for group in (1, 2))
    return concat(_pseudonymize_characters(name, keyed), tld)


def _pseudonymize_phone(value: Column, keyed: Permute) -> Column:
    """Preserve the calling code and leading zeros so national and international formats match."""

    def offset_first_digit(digits: Column, offset: int) -> Column:
        return transform(digits, lambda digit, i: digit + (i == 0).cast("int") * offset)

    def permute_digits(digits: Column) -> Column:
        bases = offset_first_digit(array_repeat(lit(10), size(digits)), -1)
        return when(
            size(digits) >= 6,
            offset_first_digit(keyed(offset_first_digit(digits, -1), bases), 1),
        )

    pattern = rf"^((?:\+{_CALLING_CODE})?[^1-9]*)(.*)$"
    prefix, number = (regexp_extract(value, pattern, group) for group in (1, 2))
    return let(
        let(_numbers(number), permute_digits),
        lambda digits: when(
            digits.isNotNull(), concat(prefix, replace_matches(number, "[0-9]", digits))
        ),
    )


def _pseudonymize_card(value: Column, keyed: Permute) -> Column:
    """Preserve the two-digit card network prefix and recompute the Luhn check digit."""

    def append_check_digit(digits: Column) -> Column:
        doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        terms = transform(
            reverse(digits),
            lambda d, i: when(i % 2 == 0, doubled[d.cast("int")]).otherwise(d),
        )
        total = aggregate(terms, lit(0).cast("long"), lambda acc, x: acc + x)
        return array_append(digits, pmod(-total, lit(10)))

    def permute_if_valid(digits: Column) -> Column:
        account_length = size(digits) - 3
        account = keyed(
            F.slice(digits, 3, account_length), array_repeat(lit(10), account_length)
        )
        number = let(concat(F.slice(digits, 1, 2), account), append_check_digit)
        is_valid = append_check_digit(F.slice(digits, 1, account_length + 2)) == digits
        return when(is_valid, replace_matches(value, "[0-9]", number))

    return let(_numbers(value), permute_if_valid)


def _pseudonymize_iban(value: Column, keyed: Permute) -> Column:
    """Preserve the country code and recompute the two check digits (ISO 7064, modulo 97)."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        def update_mod97(acc: Column, character: Column) -> Column:
            char_value = conv(character, 36, 10).cast("int")
            return (acc * when(char_value > 9, 100).otherwise(10) + char_value) % 97

        characters = matches(concat(bban, country, lit("00")), r"\w")
        check_digits = 98 - aggregate(characters, lit(0), update_mod97)
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), bban)

    return when(
        build_iban(account) == value,
        let(_pseudonymize_characters(account, keyed), build_iban),
    )


def _pseudonymize_ssn(value: Column, keyed: Permute) -> Column:
    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] + 1 >= _UNUSED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (_numbers(value, "[0-9]+")[i] for i in range(3))
    is_valid = (
        area.between(1, 899) & (area != _UNUSED_AREA) & (group > 0) & (serial > 0)
    )
    ranks = array(area - 1 - (area > _UNUSED_AREA).cast("int"), group - 1, serial - 1)
    return when(is_valid, let(keyed(ranks, lit(_SSN_BASES)), format_ssn))


def _pseudonymize_ipv4(value: Column, keyed: Permute) -> Column:
    octets = keyed(_numbers(value, "[0-9]+"), lit([256] * 4))
    return array_join(octets.cast("array<string>"), ".")


def _pseudonymize_ipv6(value: Column, keyed: Permute) -> Column:
    """Return the pseudonym in canonical form (RFC 5952), regardless of the input notation."""

    def offset_first_group(groups: Column, offset: int) -> Column:
        return transform(groups, lambda group, i: group + (i == 0).cast("int") * offset)

    def compress_zeros(address: Column) -> Column:
        zero_runs = (rf"^(.*?)(?::0){{{count}}}(?::|$)" for count in range(7, 1, -1))
        forms = (
            when(address.rlike(run), regexp_replace(address, run, "$1::"))
            for run in zero_runs
        )
        return coalesce(*forms, address)

    def permute_groups(groups: Column) -> Column:
        numbers = transform(groups, lambda group: conv(group, 16, 10).cast("long"))
        permuted = offset_first_group(
            keyed(offset_first_group(numbers, -_IPV6_FIRST), lit(_IPV6_BASES)),
            _IPV6_FIRST,
        )
        address = lower(
            array_join(transform(permuted, lambda group: F.hex(group)), ":")
        )
        return when(size(groups) == len(_IPV6_BASES), let(address, compress_zeros))

    num_omitted = greatest(len(_IPV6_BASES) - regexp_count(value, lit(r"\w+")), lit(1))
    expanded = replace(value, lit("::"), repeat(lit(":0:"), num_omitted))
    return let(matches(expanded, r"\w+"), permute_groups)


def _pseudonymize_date(value: Column, keyed: Permute) -> Column:
    """Pseudonymize a valid date from 1900 to 2099, preserving its format.

    When two numbers precede the year, the first is parsed as the month unless it exceeds 12.
    """
    month_names = split(lit(_MONTHS), " ")
    short_names = transform(month_names, lambda name: left(name, lit(3)))

    def rewrite_date(fields: Column) -> Column:
        def parse_field(field: Column) -> Column:
            digits = regexp_extract(field, r"\d+", 0).try_cast("int")
            return coalesce(digits, array_position(short_names, left(field, lit(3))))

        def format_field(original: Column, number: Column) -> Column:
            is_full_name = array_contains(month_names, original)
            ordinal_suffix = when(number.between(4, 20), "th").otherwise(
                coalesce(get(lit(["th", "st", "nd", "rd"]), number % 10), lit("th"))
            )
            digits = concat_ws("", regexp_extract(original, "^0", 0), number)
            return (
                when(
                    original >= "A",
                    when(is_full_name, month_names).otherwise(short_names)[number - 1],
                )
                .when(original.rlike("[a-z]"), concat(digits, ordinal_suffix))
                .otherwise(digits)
            )

        def replace_fields(order: Column) -> Column:
            def format_date(ymd: Column) -> Column:
                ordered = transform(
                    order, lambda part: ymd[instr(lit("ymd"), part) - 1]
                )
                formatted = replace_matches(
                    value, r"\w+", zip_with(fields, ordered, format_field)
                )
                return when(ymd.isNotNull(), formatted)

            indices = (array_position(order, part).cast("int") - 1 for part in "ymd")
            return let(
                _permute_date(*(parse_field(fields[i]) for i in indices), keyed),
                format_date,
            )

        is_day_first = (fields[1] >= "A") | (parse_field(fields[0]) > 12)
        order = (
            when(fields[0].rlike(r"\d{4}"), "ymd")
            .when(is_day_first, "dmy")
            .otherwise("mdy")
        )
        return let(split(order, ""), replace_fields)

    return let(matches(value, r"\w+"), rewrite_date)


def _permute_date(year: Column, month: Column, day: Column, keyed: Permute) -> Column:
    """Permute a date within its equivalence class; return [year, month, day], or null if invalid.

    Dates in a class have the same number of month and day digits and the same day/month ambiguity.
    Swapping day and month in an ambiguous date also swaps them in its pseudonym. The pseudonym thus
    fits any format of the original, and ``05/12/1980`` maps consistently under either reading.
    """

    def classify_date(day: date) -> tuple:
        order = 2 if day.day > 12 else (day.day > day.month) - (day.day < day.month)
        return day.month > 9, day.day > 9, order

    cycle = [date(2000, 1, 1) + timedelta(days) for days in range(4 * 365 + 1)]
    cycle.sort(
        key=lambda day: (classify_date(day), day.year, sorted([day.month, day.day]))
    )
    classes = list(map(classify_date, cycle))
    counts = Counter(map(classify_date, cycle))
    date_codes = int_array_literal(
        [d.year % 4 * 10_000 + d.month * 100 + d.day for d in cycle]
    )
    class_starts, class_sizes = (
        int_array_literal(list(map(lookup, classes)))
        for lookup in (classes.index, counts.get)
    )

    def permute_within_class(index: Column) -> Column:
        def get_date_code(digits: Column) -> Column:
            return date_codes[(class_starts[index] + digits[1]).cast("int")]

        def cycle_walk(digits: Column, attempt: Column) -> Column:
            # 29 February 1900 is in the lookup table but is not a valid date, so permute again.
            should_permute = (attempt == 0) | (
                (digits[0] == 0) & (get_date_code(digits) == 229)
            )
            bases = array(lit(_CYCLES), class_sizes[index])
            return when(should_permute, keyed(digits, bases)).otherwise(digits)

        def decode_date(digits: Column) -> Column:
            code = get_date_code(digits)
            new_year = _FIRST_YEAR + 4 * digits[0] + floor(code / 10_000)
            return array(new_year, floor(code / 100) % 100, code % 100).cast(
                "array<int>"
            )

        digits = array(floor((year - _FIRST_YEAR) / 4), index - class_starts[index])
        return aggregate(int_array_literal([0, 1]), digits, cycle_walk, decode_date)

    is_valid = concat_ws("-", year, month, day).try_cast("date").isNotNull()
    is_in_range = year.between(_FIRST_YEAR, _FIRST_YEAR + 4 * _CYCLES - 1)
    index = (
        array_position(date_codes, (year % 4 * 10_000 + month * 100 + day).cast("int"))
        - 1
    )
    return when(is_valid & is_in_range, let(index.cast("int"), permute_within_class))


def _national_number_pattern(min_digits: int, max_digits: int) -> str:
    """Build the regex. Past ``min_digits``, short space-separated groups match only in a series."""
    separator = r"(?:[.-]|(?<= \d\d) (?=\d\d)| (?=\d{3}|\d\d \d\d))?"
    required = rf"(?: ?\(0\))?(?:(?: ?\(|\) ?|[ ./-])?\d){{{min_digits}}}"
    return rf"{required}(?:{separator}\d){{0,{max_digits - min_digits}}}"


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_GROUP = r":\p{XDigit}{1,4}+"
_IPV6 = rf"[23]\p{{XDigit}}{{3}}(?:(?:{_GROUP}){{7}}|(?:{_GROUP}){{1,5}}:(?:{_GROUP}){{1,5}})"
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# In a series of digit groups, match a card at a major network prefix, or else at the end.
_CARD = (
    r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    r"|(?:[3-6]\d|2[2-7])\d\d(?:(?: \d{4}){3}|(?:-\d{4}){3})|\d{4}(?:[ -]\d{4}){3}(?![ -]\d{4})"
)
_PHONE = "|".join(
    [
        *(
            rf"\+(?:{codes}){_national_number_pattern(*n)}"
            for n, codes in _PHONE_LENGTHS.items()
        ),
        rf"\+{_CALLING_CODE}{_national_number_pattern(*_OTHER_PHONE_LENGTH)}",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"(?:\(0[1-9]\d{0,2}\) ?|0[1-9]\d{0,2}[ -])\d{3,4}[ -]\d{4}(?![ -]\d{4})",
        r"0[1-9]\d[ -]\d{4}[ -]\d{4}|0[1-9]\d{1,3}[ /-]\d{6,8}|0[1-9](?:[ .]\d\d){4}",
    ]
)
_MONTH = f"(?:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTHS.split())})"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_DATE = "|".join(
    [
        *(
            rf"\d{{4}}[{sep}]\d\d?[{sep}]\d\d?|\d\d?[{sep}]\d\d?[{sep}]\d{{4}}"
            for sep in "-/."
        ),
        rf"(?:{_DAY} {_MONTH}|{_MONTH} {_DAY}),? \d{{4}}",
    ]
)
_UNSPACED = _to_regex_ranges(_UNSPACED_ALPHABETS)
_LETTERS = rf"A-Za-z[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]"
_MAILBOX = rf"[{_LETTERS}0-9_.%+-]"
# Match lazily from one possible TLD to the next: a greedy group could overflow the JVM stack.
_DOMAIN = (
    rf"(?!\.)[{_UNSPACED}]*+(?:(?:(?!\.\.)[{_LETTERS}0-9.-])*?\.[{_LETTERS}]{{2,}}+)++"
)
# A number must not be part of a longer word or number, though a time may follow a date.
_NUMBER_END = r"(?:(?=T\d)|(?![0-9A-Za-z]|\.\d))"

_EMAIL = PiiFormat(
    "email",
    rf"(?:{_MAILBOX}++|[{_UNSPACED}]++)@{_DOMAIN}",
    _pseudonymize_email,
    is_certain=True,
)
_NUMBERS = tuple(
    PiiFormat(
        name, f"(?:{pattern}){_NUMBER_END}", pseudonymize, name in ("iban", "card")
    )
    for name, pattern, pseudonymize in [
        ("iban", rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})", _pseudonymize_iban),
        ("card", _CARD, _pseudonymize_card),
        ("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
        ("phone", _PHONE, _pseudonymize_phone),
        ("ipv4", rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ipv4),
        ("ipv6", _IPV6, _pseudonymize_ipv6),
        ("date", _DATE, _pseudonymize_date),
    ]
)
FORMATS = (_EMAIL, *_NUMBERS)

# Zero-width match at every position where PII may start. The capture group holds either an email
# address or a lookahead window longer than the longest numeric format.
CANDIDATE_PATTERN = (
    rf"(?<![0-9A-Za-z])(?:(?<!{_MAILBOX})(?={_MAILBOX}++@)|(?<![{_UNSPACED}])(?=[{_UNSPACED}]++@)"
    rf"|(?=[0-9A-Z+(])(?<!\d\.)(?={'|'.join(fmt.shape for fmt in _NUMBERS)}))"
    rf"(?=((?<![._%+-]){_EMAIL.shape}|(?s:.){{1,80}}+))"
)
