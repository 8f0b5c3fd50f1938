"""Surrogates: every entity gets another one of its kind.  All personal data here is made up for the tests."""

import random
from hashlib import blake2b

import pytest

from rivulet.llm import secrets, surrogates

KEY = blake2b(b"test").digest()

ENTITIES = [
    ("email", "王伟@公司.com"), ("email", "ana.maria@firma.example"), ("email", "иван@почта.рф"), ("name", "Mr. Fa"), ("name", "Frau Łoś"),
    ("name", "Mrs. Ødegård"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"), ("ipv6", "2001:db8::8a2e:370:7334"),
    ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB29NWBK60161331926819"), ("ssn", "078-05-1120"), ("phone", "+49 30 1234567"),
]


@pytest.mark.parametrize(("kind", "entity"), ENTITIES)
def test_no_entity_is_its_own_surrogate(kind, entity):
    text, found = surrogates.replace_entities(f"see {entity} there", KEY)
    assert [(k, e) for k, e, _ in found] == [(kind, entity)]
    assert found[0][2] != entity and text == f"see {found[0][2]} there"
    again = surrogates.replace_entities(text, KEY)[1]
    assert [k for k, *_ in again] == [kind]  # the surrogate is of the same kind


@pytest.mark.parametrize("size", [2, 3, 21, 1000])
def test_the_permutation_is_one_circle(size):
    seen, at = [], 0
    for _ in range(size):
        at = surrogates._permuted(at, size, KEY, "x")
        seen.append(at)
    assert sorted(seen) == list(range(size)) and at == 0


def test_short_names_all_change_and_stay_apart():
    names = [f"{a}{b}" for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou"]
    new = [surrogates.surrogate("name part", n, KEY) for n in names]
    assert sorted(new) == sorted(set(new)) and all(a != b for a, b in zip(names, new, strict=True))


def test_names_without_a_title_and_plain_text():
    text, found = surrogates.replace_entities("Yesterday John Carver met Anna. Carver left at 10:30:15 for IBAN lessons.", KEY)
    assert {e for _, e, _ in found} == {"John", "Carver"} and "Carver" not in text and "10:30:15" in text
    plain = "The river Rhine rises in March. Version 1.2.3 of DE12 has 100-20-30 parts; Paul alone stays."
    assert surrogates.replace_entities(plain, KEY) == (plain, [])


def test_login_rule_takes_linear_time_on_long_words():
    rule = next(r for r in secrets.MORE_RULES if r.kind == "url_login")
    letters = "".join(random.Random(1).choices("abc.", k=1_000_000))
    assert not rule.compiled().search(letters)
    assert rule.compiled().search(f"{letters} db://user:made-up@host").group().startswith("db://")
