"""Test that pseudonyms are format-preserving, one-to-one and reversible. All PII is synthetic."""

import hashlib
import ipaddress
import random
import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
import xxhash
from pyspark.sql.functions import col, expr, lit, regexp_extract

from tallymark.llm import feistel, inputs, jobs, pseudonyms
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    LONG_TEXT,
    make_documents_df,
    read_table_rows,
)
from tests.support import assert_same_rows, configured, get_executed_plan, rows

KEY = "made up for the test"
# Synthetic values or published test numbers.
VALID_PII = {
    "email": [
        "Jo.Doe+7@mail3.example.com",
        "jo.doe+7@mail3.example.com",
        "zoé@bücher.example",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "BE68 5390 0754 7034",
    ],
    "card": ["4111 1111 1111 1111", "4111111111111111", "3782-822463-10005"],
    "ssn": ["123-45-6789", "899-99-9999", "667-01-0001"],
    "phone": ["+1 (337) 555-0149", "+13375550149", "337.555.0149", "+49 30 5550149"],
    "ipv4": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "ipv6": [
        "2001:db8::1",
        "2001:db8:0:1:2:3:4:abcd",
        "3fff:0:0:1::5",
        "2001:db8::1:0:0:1",
    ],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
}
INVALID_PII = """4111111111111112 GB83WEST12345698765432 666-12-3456 123-00-6789 256.1.1.1 1.2.3.4.5
2023-02-29 1899-12-31 13/13/2020 0.4111111111111111 x4111111111111111 a@b version 2.0 12345
31 April 2020 or February 30, 2020 or 2020/13/01 2001:db8:1:2:3::4:5:6 x[2000::2] 2024:01:02:03"""


def passes_luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0


def reference_feistel(digits, bases, tweak):
    """Permute ``digits`` with a pure-Python implementation of the Feistel network."""
    key = hashlib.sha256(KEY.encode()).hexdigest()
    digits = list(digits)
    for round_index in range(10):
        message = ":".join(
            map(
                str,
                [
                    key,
                    tweak,
                    round_index,
                    len(digits),
                    *digits[1 - round_index % 2 :: 2],
                ],
            )
        )
        seed = xxhash.xxh64_intdigest(
            hashlib.sha256(message.encode()).hexdigest().encode(), 42
        )
        for pos in range(round_index % 2, len(digits), 2):
            digest = xxhash.xxh64_digest(pos.to_bytes(4, "little"), seed)
            digits[pos] = (digits[pos] + int.from_bytes(digest, signed=True)) % bases[
                pos
            ]
    return digits


def replace_trailing_digits(value, digits):
    """Return ``value`` with its trailing digits replaced by ``digits``."""
    new_digits = iter([*re.findall(r"\d", value)[: -len(digits)], *map(str, digits)])
    return re.sub(r"\d", lambda _: next(new_digits), value)


def plain_pseudonyms(text):
    """Pseudonymize card and North American phone numbers in pure Python.

    Collect matches at every candidate offset first, then resolve overlaps.
    """
    card_pattern = r"(\d{16}|([3-6]\d|2[2-7])\d\d(( \d{4}){3}|(-\d{4}){3})"
    card_pattern += r"|\d{4}([ -]\d{4}){3}(?![ -]\d{4}))\b"
    cards, phones = {}, {}
    for start in (match.start() for match in re.finditer(r"(?<!\w)[\d+]", text)):
        if (match := re.match(card_pattern, text[start:])) and passes_luhn(match[0]):
            account = reference_feistel(
                map(int, re.findall(r"\d", match[0])[2:-1]), [10] * 13, "card"
            )
            candidates = (
                replace_trailing_digits(match[0], [*account, check_digit])
                for check_digit in range(10)
            )
            cards[start] = next(filter(passes_luhn, candidates))
        elif match := re.match(r"(\+1 )?\d{3}[ -]\d{3}[ -]\d{4}\b", text[start:]):
            first, *rest = map(int, re.findall(r"\d", match[0])[-10:])
            first, *rest = reference_feistel(
                [first - 1, *rest], [9] + [10] * 9, "phone"
            )
            phones[start] = replace_trailing_digits(match[0], [first + 1, *rest])
    last_end = 0
    for start, pseudonym in sorted((cards | phones).items()):
        if start >= last_end and (
            start in cards
            or not any(
                start < card_start < start + len(pseudonym) for card_start in cards
            )
        ):
            last_end = start + len(pseudonym)
            text = text[:start] + pseudonym + text[last_end:]
    return text


def pseudonymize_round_trip(spark, texts):
    def transform_texts(values, inverse):
        text_col = pseudonyms.pseudonymize_text(col("text"), KEY, inverse)
        result_df = make_documents_df(spark, enumerate(values)).select(
            "doc_id", text_col
        )
        return [text for _, text in sorted(rows(result_df))]

    pseudonymized = transform_texts(texts, False)
    return pseudonymized, transform_texts(pseudonymized, True)


def shape(text):
    for alphabet in ("A-Z", "a-z", "0-9", "à-þ"):
        text = re.sub(f"[{alphabet}]", alphabet[0], text)
    return text


def normalize_text(text):
    return re.sub(r"\W", "", text).lower()


@pytest.fixture(scope="module")
def replaced(spark):
    """Return ``VALID_PII`` pseudonyms by kind, checking each value matches once in its own document."""
    values = [
        (kind, value) for kind, examples in VALID_PII.items() for value in examples
    ]
    docs_df = make_documents_df(
        spark, [(n, f"é <{value} EUR>.") for n, (_, value) in enumerate(values)]
    )
    pseudonyms_by_kind = {kind: [] for kind in VALID_PII}
    for row in sorted(pseudonyms.pseudonymize(docs_df, KEY).collect()):
        kind, value = values[row.doc_id]
        assert (row.n_replaced, row[f"n_{kind}"]) == (1, 1), value
        pseudonyms_by_kind[kind].append(
            row.text.removeprefix("é <").removesuffix(" EUR>.")
        )
    return pseudonyms_by_kind


def test_pseudonyms_change_value_but_preserve_format_and_validity(replaced):
    for kind, values in VALID_PII.items():
        for value, pseudonym in zip(values, replaced[kind]):
            assert pseudonym != value and (
                kind in ("ipv4", "ipv6") or shape(pseudonym) == shape(value)
            )
    assert all(map(passes_luhn, replaced["card"])) and replaced["card"][0][0] == "4"
    assert all(map(ipaddress.IPv4Address, replaced["ipv4"]))
    for pseudonym in map(ipaddress.IPv6Address, replaced["ipv6"]):
        assert str(pseudonym) in replaced["ipv6"] and pseudonym in ipaddress.ip_network(
            "2000::/3"
        )
    assert not any(re.search("^(000|666|9)|-00-|-0000", ssn) for ssn in replaced["ssn"])
    iban = replaced["iban"][1]
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def test_pseudonyms_are_consistent_across_formats(replaced):
    for kind in ("email", "iban", "card", "phone"):
        assert normalize_text(replaced[kind][0]) == normalize_text(replaced[kind][1])
    assert normalize_text(replaced["phone"][0]) == "1" + normalize_text(
        replaced["phone"][2]
    )
    dates = map(
        datetime.strptime, replaced["date"], ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y")
    )
    assert len(set(dates)) == 1


def test_long_form_dates_and_ipv6_addresses_match_short_form_pseudonyms(
    spark, replaced
):
    def format_date_variants(date):
        return (
            f"{date.day} {date:%B %Y}; {date:%B} {date.day}, {date:%Y}; {date:%Y/%m/%d}"
        )

    dates = [
        list(map(datetime.fromisoformat, values["date"][::3]))
        for values in (VALID_PII, replaced)
    ]
    cases = [tuple(map(format_date_variants, date_pair)) for date_pair in zip(*dates)]
    cases += [("2001:0DB8:0000:0:0:0:0:0001", replaced["ipv6"][0])]
    docs_df = make_documents_df(spark, enumerate(text for text, _ in cases))
    result_df = pseudonyms.pseudonymize(docs_df, KEY).select("doc_id", "text")
    assert_same_rows(
        rows(result_df), list(enumerate(expected for _, expected in cases))
    )


def test_pii_adjacent_to_other_digits_matches_reference(spark):
    rng = random.Random(4)

    def random_digits(size):
        return str(rng.randrange(10 ** (size - 1), 10**size))

    def random_card():
        number = next(
            filter(
                passes_luhn,
                (rng.choice("1345") + random_digits(15) for _ in range(999)),
            )
        )
        return rng.choice(["", " ", "-"]).join(re.findall("....", number))

    def random_phone():
        return rng.choice(["", "+1 "]) + rng.choice(" -").join(
            map(random_digits, (3, 3, 4))
        )

    factories = [
        random_card,
        random_phone,
        lambda: random_digits(rng.randint(1, 4)),
        lambda: random_digits(4),
        lambda: "é,",
    ]
    texts = [
        " ".join(factory() for factory in rng.choices(factories, k=k))
        for k in [6] * 300 + [900]
    ]
    result_df = pseudonyms.pseudonymize(make_documents_df(spark, enumerate(texts)), KEY)
    assert [row.text for row in sorted(result_df.collect())] == list(
        map(plain_pseudonyms, texts)
    )


def test_pseudonyms_are_independent_of_surrounding_text(spark):
    cases = [
        ("order 2024 {}", "4111 1111 1111 1111"),
        ("exp 12/2027 {}", "4111-1111-1111-1111"),
        ("123 456 {} 2027", "4111 1111 1111 1111"),
        ("{} 24 hours", "+1 415 555 0132"),
        ("{} 24 hours", "+49 30 5550149"),
        ("{} 365 days", "+44 20 7946 0958"),
        ("room 101 {}", "415 555 0132"),
        ("{} 9 to 5", "020 7946 0958"),
        ("7 {} 8", "25/12/1980"),
        ("on {}.", "3/7/1985"),
        ("by {},", "October 22nd, 1985"),
        ("{}...and", "jo@example.com"),
        ("<{}>", "иван@example.com"),
        ("请联系{}谢谢", "jo@" + "a." * 12 + "example.org"),
    ]
    values = [value for _, value in cases]
    texts = [template.format(value) for template, value in cases]
    pseudonymized, restored = pseudonymize_round_trip(spark, values + texts)
    pseudonym_map = dict(zip(values, pseudonymized))
    assert restored == values + texts and not any(
        value == pseudonym_map[value] for value in values
    )
    assert pseudonymized[len(values) :] == [
        template.format(pseudonym_map[value]) for template, value in cases
    ]
    assert pseudonym_map["+44 20 7946 0958"][4:] == pseudonym_map["020 7946 0958"][1:]
    assert pseudonym_map["+1 415 555 0132"][3:] == pseudonym_map["415 555 0132"]
    assert re.fullmatch(
        "(?!иван)[а-я]{4}@[a-z]{7}.com", pseudonym_map["иван@example.com"]
    )


def test_date_pseudonyms_are_unique_and_consistent_across_formats(spark):
    def format_date_variants(date):
        return f"{date:%Y-%m-%d} {date:%d/%m/%Y} {date:%m/%d/%Y} {date.day}.{date.month}.{date.year}"

    dates = [datetime(1900, 1, 1) + timedelta(n) for n in range(0, 73049, 97)]
    dates = sorted({*dates, *(datetime(year, 2, 29) for year in range(1904, 2100, 4))})
    texts = list(map(format_date_variants, dates))
    pseudonymized, restored = pseudonymize_round_trip(spark, texts)
    assert restored == texts and len(set(pseudonymized)) == len(dates)
    assert pseudonymized == [
        format_date_variants(datetime.fromisoformat(text[:10]))
        for text in pseudonymized
    ]
    assert sum(old == new for old, new in zip(texts, pseudonymized)) <= 2


def test_feistel_network_is_a_key_dependent_permutation(spark):
    digits = expr("array(id % 7, id div 7 % 10, id div 70)")
    bases = lit([7, 10, 26])
    permuted_cols = [
        feistel.permute(digits, bases, key, "tweak") for key in ("one", "other")
    ]
    results = rows(spark.range(7 * 10 * 26).select(digits, *permuted_cols))
    original, first_permutation, second_permutation = zip(*results)
    assert sorted(original) == sorted(first_permutation) == sorted(second_permutation)
    assert sum(a == b or b == c for a, b, c in results) < 12


def test_only_correct_key_restores_text(spark):
    text = (
        " and ".join(value for values in VALID_PII.values() for value in values)
        + " or "
        + INVALID_PII
    )
    pseudonymized_df = make_documents_df(spark, [(1, text)]).select(
        pseudonyms.pseudonymize_text(col("text"), KEY)
    )
    restored_cols = (
        pseudonyms.pseudonymize_text(col("text"), key, inverse=True)
        for key in (KEY, "wrong")
    )
    ((correct_key_text, wrong_key_text),) = rows(
        make_documents_df(spark, [(1, pseudonymized_df.first()[0])]).select(
            *restored_cols
        )
    )
    assert correct_key_text == text != wrong_key_text and wrong_key_text.endswith(
        INVALID_PII
    )


def test_handles_edge_case_documents(spark, replaced):
    unchanged_docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, INVALID_PII),
        (21, "1" * 100_000),
        (22, "a." * 50_000 + "@"),
    ]
    unchanged_docs += [(25, "a@" + "b." * 50_000)]
    card = VALID_PII["card"][1]
    pseudonym = replaced["card"][1]
    docs_df = make_documents_df(
        spark, [*unchanged_docs, (23, f"{LONG_TEXT} {card}"), (24, f"{card} " * 2000)]
    )
    result_df = pseudonyms.pseudonymize(docs_df, KEY).select(
        "doc_id", "text", "n_replaced"
    )
    expected = [(23, f"{LONG_TEXT} {pseudonym}", 1), (24, f"{pseudonym} " * 2000, 2000)]
    assert_same_rows(rows(result_df), expected + [(*doc, 0) for doc in unchanged_docs])
    assert rows(pseudonyms.pseudonymize(make_documents_df(spark, []), KEY)) == []


def test_job_pseudonymizes_all_pii_without_python_udfs_or_shuffle(spark, medium_dir):
    with configured(spark, {inputs.PSEUDONYM_KEY_SETTING: KEY}):
        result_df = jobs.pseudonymized_documents(spark, medium_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
    output_by_id = dict(rows(result_df.select("doc_id", "text")))
    for row in read_table_rows(medium_dir, "documents"):
        text, pseudonymized = row["text"], output_by_id[row["doc_id"]]
        values = re.findall(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+", text)
        values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not any(value in pseudonymized for value in values) and (
            pseudonymized == text
        ) == (not values)


def fake_cluster_session():
    settings = {}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    return SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)


def test_generated_cluster_keys_are_unique_stable_and_not_leaked():
    sessions = [fake_cluster_session(), fake_cluster_session()]
    with pytest.warns(UserWarning, match="random key") as caught_warnings:
        keys = [inputs.get_pseudonym_key(session) for session in sessions]
    assert len({*keys, inputs.DEV_PSEUDONYM_KEY}) == 3
    assert [inputs.get_pseudonym_key(session) for session in sessions] == keys
    assert not any(
        key in str(warning.message) for key in keys for warning in caught_warnings
    )


def test_missing_key_warns_and_empty_key_raises(spark):
    with pytest.warns(UserWarning, match="anyone can reverse"):
        assert inputs.get_pseudonym_key(spark) == inputs.DEV_PSEUDONYM_KEY
    with pytest.warns(UserWarning, match=f"{inputs.PSEUDONYM_KEY_SETTING}.*random key"):
        assert re.fullmatch(
            "[0-9a-f]{64}", inputs.get_pseudonym_key(fake_cluster_session())
        )
    with pytest.raises(ValueError, match="key"):
        pseudonyms.pseudonymize(make_documents_df(spark, []), "")


def test_long_domain_with_mixed_width_characters_does_not_overflow_stack(spark):
    # Synthetic email address.
    address = "a@" + "b\U0001d400" * 50_000 + ".example"
    email_pattern = next(
        pii_format.shape
        for pii_format in pseudonyms.FORMATS
        if pii_format.name == "email"
    )
    docs_df = make_documents_df(spark, [(1, f"{address}..more")])
    assert rows(docs_df.select(regexp_extract("text", f"^{email_pattern}", 0))) == [
        (address,)
    ]
