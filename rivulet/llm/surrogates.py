"""Replacing personal data by keyed surrogates of the same kind.

A surrogate keeps the shape of what it replaces: letters stay letters of the
same script, case and sound class, digits stay digits, separators stay where
they are, a valid card number stays valid, and given names stay within their
gender and script.  All texts of one shape form a finite set, and the key picks
one permutation of it that leaves nothing in its place.  So equal entities get
equal surrogates in every document, different ones never share a surrogate, and
none is its own, without any table of entities that tasks would have to agree on.
"""

from __future__ import annotations

import re
from functools import cache, lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from secrets import token_hex

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import free_names
from rivulet.sources.tables import read_table

KINDS = ("email", "iban", "phone", "card", "ssn", "ip", "ipv6", "name")

# Characters that may stand for one another: vowels, consonants and digits, by script.  Other letters move within
# their block of 128 code points.
CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "0123456789", "áéíóúàèìòùâêîôûäëïöü", "çñß",
           "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_CLASS = {c: group for group in CLASSES for c in group}


@cache
def _class(c: str) -> str | None:
    """The characters that may stand for ``c``, itself included; None for what stays as it is."""
    if c in _CLASS or not c.isalpha() or c.lower() != c:
        return _CLASS.get(c)
    start = ord(c) // 128 * 128
    return "".join(x for x in map(chr, range(start, start + 128)) if x.isalpha() and x.lower() == x and x not in _CLASS)


# Given names by script and gender.
GIVEN_NAMES = (
    ("Adam", "Alexander", "Anton", "Carlos", "Daniel", "David", "Felix", "George", "Hans", "Henri", "Hugo", "James", "Jean",
     "John", "Juan", "Karl", "Louis", "Lucas", "Marco", "Martin", "Michael", "Oscar", "Paul", "Peter", "Robert", "Thomas"),
    ("Alice", "Anna", "Camille", "Carmen", "Clara", "Elena", "Emma", "Eva", "Helen", "Ines", "Irene", "Jane", "Julia",
     "Laura", "Lucia", "Maria", "Marie", "Martha", "Mary", "Nina", "Olivia", "Paula", "Rosa", "Sarah", "Sofia", "Sophie"),
    ("Александр", "Алексей", "Андрей", "Борис", "Виктор", "Владимир", "Дмитрий", "Иван", "Михаил", "Николай", "Павел", "Сергей"),
    ("Анна", "Вера", "Галина", "Елена", "Ирина", "Мария", "Надежда", "Наталья", "Ольга", "Светлана", "Софья", "Татьяна"),
)
_GIVEN = {name.lower(): names for names in GIVEN_NAMES for name in names}
_TITLES = r"Mrs?\.?|Ms\.?|Miss|Herr|Frau|Señora?|Monsieur|Madame|Mme|г-н|г-жа"

# Words that follow a title without being a name; elsewhere in a text they stay as they are.
_NOT_NAMES = frozenset(("Ambassador", "America", "Chairman", "Governor", "Judge", "Justice", "Mayor", "Minister", "President", "Secretary",
                        "Senator", "Speaker", "Universe", "World"))

# Phone numbers without a country code: North American ones, and those with a leading 0, also in pairs of digits.
_NATIONAL = (r"(?<![\w+])(?<!\d[.,/-])(?:(?:1[ .-])?(?:\([2-9]\d\d\)[ .-]?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}"
             r"|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,5}(?![ -]\d{4}(?!\w))|0[1-9](?:[ .-]\d\d){4})(?!\w|[.,/-]\d)")

_PATTERNS = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"),
    "phone": re.compile(r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|" + _NATIONAL),
    "iban": re.compile(r"(?<!\w)[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"),
    "ssn": re.compile(r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"),
    "ipv6": re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,7}(?![\w:]|\.\d)"),
    "card": re.compile(r"(?<!\w)(?<!\d[.-])(?<![A-Z]{2}\d\d )\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"),
    "name": re.compile(rf"(?<!\w)(?:{_TITLES}) ([^\W\d_a-zа-я][^\W\d_]+(?:[ -][^\W\d_a-zа-я][^\W\d_]+)?)"),
}
# A given name and a surname show a name without a title.
_FULL_NAME = re.compile(rf"(?<![\w@])({'|'.join(n for names in GIVEN_NAMES for n in names)}) ([^\W\d_a-zа-я][^\W\d_A-ZА-Я]+)(?![\w@])")
# A name after its title, or any other word that could be part of one.
_MENTION = re.compile(_PATTERNS["name"].pattern + r"|(?<![\w@])[^\W\d_a-zа-я][^\W\d_]+(?![\w@])")
_RESERVED_HOST = re.compile(r"(?:^|\.)(?:example\.(?:com|net|org)|example|test|invalid)$", re.IGNORECASE)
_TITLE = re.compile(_TITLES)


def _shuffled(value: int, size: int, key: bytes, about: str, turns: range) -> int:
    """The place of ``value`` in a keyed permutation of 0 .. size - 1, or with falling ``turns`` the value at that place.

    A Feistel network, walked until it lands inside.
    """
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask = (1 << half) - 1
    width = half // 8 + 9
    back = turns[0] > turns[-1]
    while True:
        left, right = value >> half, value & mask
        for turn in turns:
            known = left if back else right
            data = b"%d|%b|%b" % (turn, about.encode(), known.to_bytes(width, "big"))
            digest = b"".join(blake2b(data + bytes([i]), key=key).digest() for i in range(width // 64 + 1))
            noise = int.from_bytes(digest, "big") & mask
            left, right = (right ^ noise, left) if back else (right, left ^ noise)
        value = left << half | right
        if value < size:
            return value


def _permuted(value: int, size: int, key: bytes, about: str) -> int:
    """The value that follows ``value`` in a keyed circle through all of 0 .. size - 1; never itself unless it is alone."""
    place = _shuffled(value, size, key, about, range(8))
    return _shuffled((place + 1) % size, size, key, about, range(7, -1, -1))


def _reshaped(text: str, key: bytes, about: str, fixed: frozenset[int] = frozenset()) -> str:
    """``text`` with every letter and digit exchanged within its class; case, other characters and ``fixed`` places stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    groups = [None if i in fixed else _class(c) for i, c in enumerate(low)]
    value, size = 0, 1
    for c, group in zip(low, groups, strict=True):
        if group:
            value, size = value * len(group) + group.index(c), size * len(group)
    if size == 1:
        return text
    shape = about + "".join(c if group is None else f"\0{group[0]}" for c, group in zip(low, groups, strict=True))
    value = _permuted(value, size, key, shape)
    for i in range(len(low) - 1, -1, -1):
        if group := groups[i]:
            value, place = divmod(value, len(group))
            low[i] = group[place]
    return "".join(c.upper() if old.isupper() and len(c.upper()) == 1 else c for c, old in zip(low, text, strict=True))


def _email(text: str, key: bytes) -> str:
    host = text.index("@") + 1
    kept = _RESERVED_HOST.search(text[host:])
    start = host + kept.start() if kept else text.rindex(".")
    return _reshaped(text, key, "email", frozenset(range(start, len(text))))


def _phone(text: str, key: bytes) -> str:
    """The country code or the leading 0 or 1 stays, and so does an exchange of 555, which is kept for fiction."""
    start = re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?0|1(?=\D)|", text).end()
    fixed = set(range(start))
    if re.match(r"\+1|\(?[1-9]", text) and (fiction := re.search(r"(?<=\D)555(?=\D)", text)):
        fixed |= set(range(*fiction.span()))
    return _reshaped(text, key, "phone", frozenset(fixed))


def _luhn(digits: str) -> int:
    """The check digit of a payload."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes) -> str:
    digits = re.sub(r"\D", "", text)
    payload = _reshaped(digits[:-1], key, "card")
    new = iter(payload + str((int(digits[-1]) - _luhn(digits[:-1]) + _luhn(payload)) % 10))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _ip(text: str, key: bytes) -> str:
    value = int.from_bytes(bytes(map(int, text.split("."))), "big")
    return ".".join(map(str, _permuted(value, 1 << 32, key, "ip").to_bytes(4, "big")))


def _ipv6(text: str, key: bytes) -> str:
    """The network prefix of 16 bits stays, and with it the kind of address."""
    try:
        value = int(IPv6Address(text))
    except ValueError:  # a time or another run of numbers
        return text
    rest = (1 << 112) - 1
    return str(IPv6Address(value & ~rest | _permuted(value & rest, rest + 1, key, "ipv6")))


def _iban(text: str, key: bytes) -> str:
    """The country stays, and the check digits are right if they were; other text of that shape stays."""
    def rest(account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + text[:2])) * 100 % 97

    plain = text.replace(" ", "")
    if (rest(plain[4:]) + int(plain[2:4])) % 97 != 1:
        return text
    account = _reshaped(plain[4:], key, "iban")
    new = iter(f"{plain[:2]}{98 - rest(account):02d}{account}")
    return "".join(c if c == " " else next(new) for c in text)


def _ssn(text: str, key: bytes) -> str:
    """Moves within the numbers that can be given out."""
    new = text
    while True:
        new = _reshaped(new, key, "ssn")
        if _PATTERNS["ssn"].fullmatch(new):
            return new


def _name_part(text: str, key: bytes) -> str:
    """Listed given names move within their list; other names keep their last letter, and with it a gendered ending."""
    if names := _GIVEN.get(text.lower()):
        order = sorted(names, key=lambda n: blake2b(n.encode(), key=key).digest())
        at = next(i for i, n in enumerate(order) if n.lower() == text.lower())
        new = order[(at + 1) % len(order)]
        return new.upper() if text.isupper() else new
    new = text
    while True:  # a listed name is already someone else's surrogate
        new = _reshaped(new, key, "name", frozenset([len(text) - 1]))
        if new.lower() not in _GIVEN:
            return new


def _name(text: str, key: bytes) -> str:
    title = _TITLE.match(text).end()
    return text[:title] + "".join(p if p in " -" else _name_part(p, key) for p in re.split(r"([ -])", text[title:]) if p)


_MAKERS = {"email": _email, "phone": _phone, "card": _card, "ip": _ip, "ipv6": _ipv6, "iban": _iban, "ssn": _ssn, "name": _name, "name part": _name_part}


@lru_cache(maxsize=10_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    return _MAKERS[kind](text, key)


def _may_hold(kind: str, text: str) -> bool:
    if kind == "name":
        return bool(_PATTERNS["name"].search(text) or _FULL_NAME.search(text))
    return {"email": "@", "ssn": "-", "ipv6": ":"}.get(kind, "") in text


def _name_parts(text: str) -> set[str]:
    """The parts of all names after a title or with a listed given name, as they are and in other letter case."""
    parts = {p for m in _PATTERNS["name"].finditer(text) for p in re.split("[ -]", m.group(1))} - _NOT_NAMES
    parts |= {p for m in _FULL_NAME.finditer(text) for p in m.groups()} - _NOT_NAMES
    return parts | {p.upper() for p in parts} | {p.capitalize() for p in parts}


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and (kind, entity, surrogate) for each entity in it.

    A name is known by its title or by a listed given name before a surname; its parts are then replaced wherever the
    text has them.
    """
    found: list[tuple[str, str, str]] = []
    for kind in KINDS:
        parts = _name_parts(text) if kind == "name" else set()
        if _may_hold(kind, text):
            def swap(m: re.Match, kind=kind, parts=parts) -> str:
                alone = kind == "name" and m.group(1) is None
                if alone and m.group() not in parts:
                    return m.group()
                new = surrogate("name part" if alone else kind, m.group(), key)
                if new != m.group():
                    found.append((kind, m.group(), new))
                return new
            text = (_MENTION if kind == "name" else _PATTERNS[kind]).sub(swap, text)
    return text, found


_RESULT = "text string, entities array<struct<kind: string, entity: string, surrogate: string>>"


def with_surrogates(docs: DataFrame, key: str, entities: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars``, where there is one, counted anew.

    ``entities`` names a column for what was found: kind, entity and surrogate
    in order of kind.  Null texts stay null and have no entities; repeated rows
    get the same surrogates.
    """
    secret = blake2b(key.encode()).digest()

    @F.pandas_udf(_RESULT)
    def replaced(texts: pd.Series) -> pd.DataFrame:
        rows = [(None, []) if t is None else replace_entities(t, secret) for t in texts.where(texts.notna(), None)]
        return pd.DataFrame({"text": [t for t, _ in rows],
                             "entities": [[dict(zip(("kind", "entity", "surrogate"), e, strict=True)) for e in found] for _, found in rows]})

    [new] = free_names(docs, "_new")
    out = docs.withColumn(new, replaced("text")).withColumn("text", F.col(new)["text"])
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    if entities:
        return out.withColumn(entities, F.col(new)["entities"]).drop(new)
    return out.select(*docs.columns)


def colliding_surrogates(found: DataFrame, entities: str = "entities") -> DataFrame:
    """Surrogates that stand for more than one entity, letter case aside: an audit that should return no row."""
    each = found.select(F.explode(entities).alias("e")).select("e.*")
    return each.groupBy("kind", F.lower("surrogate").alias("surrogate")).agg(
        F.min(F.lower("entity")).alias("first"), F.max(F.lower("entity")).alias("last")).where("first != last")


def surrogate_key(spark: SparkSession) -> str:
    """The key in ``spark.rivulet.surrogate.key``; without one, a random key that lasts as long as the session."""
    setting = "spark.rivulet.surrogate.key"
    if not spark.conf.get(setting, None):
        spark.conf.set(setting, token_hex(32))
    return spark.conf.get(setting)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities of each kind it had."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = with_surrogates(docs, surrogate_key(spark), entities="entities")

    def of(kind: str):
        return F.size(F.filter("entities", lambda e: e["kind"] == kind))

    return out.select("doc_id", "text", *[of(k).alias(f"n_{k}") for k in KINDS])
