"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re

from playmart.llm import queries, recipe
from playmart.llm.person_names import GIVEN_NAMES
from playmart.llm.surrogates import replace_personal_data, pseudonymize_texts
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_docs_from_texts,
    generate_text,
    make_docs_from_rows,
)
from tests.support import to_multiset, get_physical_plan


def apply_surrogates(spark, *texts, key="test"):
    return [
        row.text
        for row in collect_sorted_by_id(
            pseudonymize_texts(make_docs_from_texts(spark, *texts), key)
        )
    ]


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    ]


def extract_digits(text):
    return [int(c) for c in text if c.isdigit()]


def is_valid_card_number(text):
    checksum = sum(
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(extract_digits(text)[::-1])
    )
    return checksum % 10 == 0 and re.match("2[2-7]|35|4|5[1-5]|6", text)


def test_surrogates_are_consistent_and_preserve_format_and_checksum_validity(spark):
    texts = [
        "Kim.Roe42@mail.example.com",
        "kim.roe42@MAIL.example.com",
        "+1 (202) 555-0143",
        "202-555-0143",
    ]
    texts += [
        "4111 1111 1111 1111",
        "4111111111111111",
        "DE89 3704 0044 0532 0130 00",
        "192.0.2.17",
    ]
    texts += ["000-12-3456", "+44 20 7946 0958", "иван@пример.рф"]
    actual = apply_surrogates(spark, *texts)
    (
        email,
        same_email,
        phone,
        same_phone,
        card,
        same_card,
        iban,
        ip,
        *_,
        cyrillic_email,
    ) = actual
    assert all(
        new != old and shape(new) == shape(old) for new, old in zip(actual, texts)
    )
    assert email.lower() == same_email.lower() and email.endswith(".com")
    assert extract_digits(phone) == [1, *extract_digits(same_phone)] and extract_digits(
        card
    ) == extract_digits(same_card)
    assert is_valid_card_number(card)
    assert (
        int("".join(str(int(c, 36)) for c in (iban[4:] + iban[:4]).replace(" ", "")))
        % 97
        == 1
    )
    assert ipaddress.ip_address(ip) and re.fullmatch("[а-я@.]+", cyrillic_email)
    assert apply_surrogates(spark, *texts[::-1]) == actual[::-1]
    assert not set(apply_surrogates(spark, *texts, key="another")) & set(actual)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    text = "Maria Quandle met Prof. Dr. John R. Quandle. Ms. Quandle said Maria knows Mr Tolbry."
    latin, cyrillic, greek = apply_surrogates(
        spark, text, "Анна Дурмова и Иван Дурмов", "Νίκος Βελτάκος"
    )
    female_name, surname, male_name, other_surname = re.fullmatch(
        r"(\w+) (\w+) met Prof\. Dr\. (\w+) R\. \2\. Ms\. \2 said \1 knows Mr (\w+)\.",
        latin,
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                other_surname,
                "Maria",
                "John",
                "Quandle",
                "Tolbry",
            }
        )
        == 8
    )
    female_name, male_name = re.fullmatch(
        "(.+) [А-Я][а-я]{3}ова и (.+) [А-Я][а-я]{3}ов", cyrillic
    ).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert re.fullmatch("(.+) [Α-Ω][α-ω]{5}ος", greek)[1] in set(
        GIVEN_NAMES["greek", "male"]
    ) - {"Νίκος"}


def test_replaces_every_part_of_compound_names(spark):
    texts = [
        "Dr. Jean-Pierre Martin-Dupont",
        "Maria Luisa Garcia Lopez",
        "Dr. John R. R. Quandle",
    ]
    texts.append("Anna" + " Tolbry-Vexmoor" * 2000 + " Ulmquist")
    for old, new in zip(
        texts,
        apply_surrogates(spark, *[f"{text} left. Nobody stayed." for text in texts]),
        strict=True,
    ):
        assert new.endswith(" left. Nobody stayed.")
        assert re.sub(r"\w", "", new.removesuffix(" left. Nobody stayed.")) == re.sub(
            r"\w", "", old
        )
        assert not any(
            old_part == new_part
            for old_part, new_part in zip(
                re.findall(r"\w{3,}", old), re.findall(r"\w{3,}", new)
            )
        )


def test_ipv6_and_mac_surrogates_are_consistent_and_preserve_format(spark):
    texts = [
        "2001:db8::8a2e:370:7334",
        "2001:0DB8:0000:0000:0000:8A2E:0370:7334",
        "2001:db8:0:8a2e::370:7334",
    ]
    texts += ["fe80::1ff:fe23:4567:890a", "00:00:5e:00:53:af", "00-00-5E-00-53-AF"]
    clean_texts = [
        "fe80::1",
        "ff:ff:ff:ff:ff:ff",
        "21-03-14-15-59-26",
        "at 2021:12:31",
        "std::face",
        "a1:" * 15 + "b2",
    ]
    actual = apply_surrogates(spark, *texts, *clean_texts)
    assert all(
        new != old and shape(new) == shape(old) for new, old in zip(actual, texts)
    )
    compressed_ip, expanded_ip, other_ip, link_local_ip = map(
        ipaddress.ip_address, actual[:4]
    )
    assert compressed_ip == expanded_ip != other_ip and link_local_ip.is_link_local
    assert actual[4] == actual[5].lower().replace("-", ":")
    assert actual[len(texts) :] == clean_texts


def test_replaces_only_pii_in_text_without_spaces(spark):
    template = "请写信给{}或者打电话{}找{}先生"
    mentions = ["kim@example.org", "202-555-0143", "John Quandle"]
    sentence, *surrogates, chinese_email = apply_surrogates(
        spark, template.format(*mentions), *mentions, "用户@例子.中国"
    )
    assert sentence == template.format(*surrogates) and not set(surrogates) & set(
        mentions
    )
    assert (
        re.fullmatch(r"[一-鿿]{2}@[一-鿿]{2}\.中国", chinese_email)
        and "用户" not in chinese_email
    )


def test_surrogates_avoid_collisions_and_real_values_in_small_value_spaces(
    spark, no_broadcast
):
    addresses = [
        f"{a}.{b}.{c}.1"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 10)
    ]
    texts = addresses + [
        f"Mr {first}{second}" for first in "BCDFGHKLMNPRSTVZ" for second in "aeio"
    ]
    actual = apply_surrogates(spark, *texts, *[texts[0]] * 500)
    assert len(set(actual)) == len(texts) and set(actual[len(texts) :]) == {actual[0]}
    assert not set(actual) & set(texts)


def test_clean_texts_and_other_columns_are_unchanged(spark):
    clean_texts = [
        "",
        None,
        "Version 2.0.1 of 2021-03-04 cost 1,234.50",
        "Apache License",
        "3.2718281828459045",
    ]
    clean_texts.append("order 4111111111111112 of DE00 3704 0044 0532 0130 00")
    rows = [
        *enumerate(clean_texts),
        *[(None, "from 192.0.2.1.")] * 2,
        (9, f"{generate_text(1, 200_000)} a@example.org"),
    ]
    docs_df = make_docs_from_rows(spark, *rows)
    pseudonymized_df = replace_personal_data(docs_df, "test")
    first, second, *unchanged, long_text = [
        row.text for row in collect_sorted_by_id(pseudonymized_df)
    ]
    assert (
        unchanged == clean_texts
        and first == second != rows[-2][1]
        and shape(first) == shape(rows[-2][1])
    )
    assert long_text[:-13] == rows[-1][1][:-13] and "example" not in long_text[-13:]
    assert (
        to_multiset(pseudonymized_df.drop("text")) == to_multiset(docs_df.drop("text"))
        and pseudonymized_df.columns == docs_df.columns
    )
    assert "Python" not in get_physical_plan(pseudonymized_df)
    assert replace_personal_data(make_docs_from_texts(spark), "test").isEmpty()


def test_recomputes_n_chars_only_for_changed_text(spark):
    docs_df = make_docs_from_texts(spark, "Christopher Quandle", "clean").selectExpr(
        "doc_id", "text", "-1L AS n_chars"
    )
    changed_row, clean_row = collect_sorted_by_id(
        replace_personal_data(docs_df, "test")
    )
    assert (changed_row.n_chars, clean_row.n_chars) == (len(changed_row.text), -1)


def test_pii_surrogates_query_replaces_all_and_only_pii(spark, sample_dir):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    docs = collect_sorted_by_id(recipe.documents(spark, sample_dir))
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.pii_surrogates(spark, sample_dir)),
        strict=True,
    ):
        pii_values = [
            value
            for value in pii_pattern.findall(doc.text)
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_pattern.sub("", row.text) == pii_pattern.sub("", doc.text)
        assert pii_values or row.text == doc.text
