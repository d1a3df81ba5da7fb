"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are permuted within their own format by a keyed Feistel
network: the halves of a value are added to keyed hashes of each other, round by
round.  Equal values get equal pseudonyms in all documents, different values
different ones, and only the key leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_NAME = r"[\p{L}\p{N}_%+-]+(?:\.[\p{L}\p{N}_%+-]+)*@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
_SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
_PHONE = r"(?<![\d(])(?:(?:\+\d{1,3}[ -]?)?(?:\(\d{3}\)|\d{3})[ -]\d{3}[ -]\d{4}|0\d{3} \d{3} \d{3})(?!\d)"
_IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
_DAY_FIRST = r"(?<![\d/])(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|1[0-2])/(?:19|20)\d\d(?![\d/])"
_NUMBER = r"(?<![\p{L}\d])\d(?:[ -]?\d){12,18}(?!\d)"
PERSONAL = "|".join([_NAME, _SECRET, _ADDRESS, _PHONE, _IDENTITY, _DATE, _DAY_FIRST, _NUMBER])
#: Dates permute among the 250 x 292 days from here on (to the year 2099).
_FIRST_DAY, _DAYS = "1900-01-01", (250, 292)


def _permuted(left: Column, right: Column, lefts: Column, rights: Column, key: str, kind: str) -> Column:
    """The pair (left < lefts, right < rights) moved to another by the keyed Feistel network: ``a`` and ``b``."""

    def step(pair: Column, number: Column) -> Column:
        drawn = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), number, pair.b), 256)
        drawn = F.conv(F.substring(drawn, 1, 14), 16, 10).cast("long")
        return F.struct(pair.b.alias("a"), F.pmod(pair.a + drawn, pair.m).alias("b"), pair.n.alias("m"), pair.m.alias("n"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"), lefts.cast("long").alias("m"), rights.cast("long").alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 19 digits moved to another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    other = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    pair = _permuted(F.left(digits, half), F.right(digits, other), power(half), power(other), key, kind)
    return F.concat(F.lpad(pair.a.cast("string"), half, F.lit("0")), F.lpad(pair.b.cast("string"), other, F.lit("0")))


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes a card number of ``digits``."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).otherwise(F.floor(digit * 2 / 10).cast("int") + digit * 2 % 10)

    return F.pmod(-F.aggregate(places, F.lit(0), add), F.lit(10)).cast("string")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in turn by ``digits``."""
    def character(place: Column) -> Column:
        own = F.substring(found, place, F.lit(1))
        return F.when(own.rlike(r"\d"), F.substring(digits, F.length(_digits(F.left(found, place))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), character), "")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data, in its own format."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    digest = F.sha2(F.concat(F.lit(key), F.lower(found)), 256)
    octet = lambda n: F.element_at(F.split(found, r"\."), n).cast("long")
    address = _permuted(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), F.lit(65536), F.lit(65536), key, "address")
    address = F.concat_ws(".", *[F.pmod(F.floor(half / size), F.lit(256)).cast("string") for half in (address.a, address.b) for size in (256, 1)])
    day_first = found.contains("/")
    written = F.when(day_first, F.lit("dd/MM/yyyy")).otherwise(F.lit("yyyy-MM-dd"))
    days = F.datediff(F.try_to_timestamp(found, written), F.lit(_FIRST_DAY).cast("date"))
    day = _permuted(F.floor(days / _DAYS[1]), days % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]), key, "date")
    date = F.date_add(F.lit(_FIRST_DAY).cast("date"), (day.a * _DAYS[1] + day.b).cast("int"))
    date = F.when(day_first, F.date_format(date, "dd/MM/yyyy")).otherwise(date.cast("string"))
    digits = _digits(found)
    phone = F.concat(F.left(digits, F.length(digits) - 10), permuted_digits(F.right(digits, F.lit(10)), key, "phone"))
    body = F.left(digits, F.length(digits) - 1)
    valid = luhn_digit(body) == F.right(digits, F.lit(1))
    moved = permuted_digits(body, key, "card")
    card = F.when(valid, _refilled(found, F.concat(moved, luhn_digit(moved)))).otherwise(found)
    return (
        F.when(found.contains("@"), F.concat(F.lit("user."), F.left(digest, F.lit(16)), F.lit("@mail.invalid")))
        .when(whole(_SECRET), F.when(found == F.lower(found), F.left(digest, F.length(found))).otherwise(F.upper(F.left(digest, F.length(found)))))
        .when(whole(_ADDRESS), address)
        .when(whole(_DATE) | day_first, F.coalesce(date, found))
        .when(whole(_IDENTITY), _refilled(found, permuted_digits(digits, key, "identity")))
        .when(whole(_PHONE), _refilled(found, phone))
        .otherwise(card)
    )


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of pieces found in ``n_replaced``.

    Replaced are mail addresses, long hexadecimal secrets, IPv4 addresses, phone
    numbers, identity numbers (``123-45-6789``), dates (``yyyy-mm-dd`` and
    ``dd/mm/yyyy``) and card numbers of 13 to 19 digits, which keep a valid check
    digit.  Impossible dates and numbers with a wrong check digit are found, but
    stay as they are.  Whoever has ``key`` can undo it all.  A null text stays
    null with 0 replaced.  All other columns and repeated rows pass through.
    """
    found = F.regexp_extract_all(F.col("text"), F.lit(PERSONAL), F.lit(0))
    between = F.split(F.col("text"), PERSONAL, -1)
    new = F.flatten(F.zip_with(between, F.transform(found, lambda x: pseudonym(x, key)), lambda gap, name: F.array(gap, F.coalesce(name, F.lit("")))))
    number = F.coalesce(F.regexp_count(F.col("text"), F.lit(PERSONAL)), F.lit(0))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_replaced")]
    return docs.select(*others, F.when(number > 0, F.array_join(new, "")).otherwise(F.col("text")).alias("text"), number.cast("long").alias("n_replaced"))
