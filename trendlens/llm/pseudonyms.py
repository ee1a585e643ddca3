"""Format-preserving pseudonyms for personal data in texts.

Card, account (IBAN), social security and phone numbers, IP addresses, dates and e-mail names are found,
validated, and permuted by a keyed Feistel network within their own format: the pseudonym of a card number is a
card number of the same length with a right check digit, that of a date is another date. Equal values get equal
pseudonyms in all documents and different values different ones, so records stay linked. Without the key, the
values can't be told. Assigned secrets link nothing; they are replaced by keyed hash digits of the same length.

All of it is built-in expressions on one row at a time: no shuffle, no Python. The key is read from a table of one
row, so it stands in no query plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.arrays import let

ROUNDS = 8

_MONTH = "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
_GROUPS = "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"

#: How each kind of value is written.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?i:token|secret|password|passwd|api[_-]?key)[\"']? ?[=:] ?(?:\"[\w-]{16,}+\"|'[\w-]{16,}+'|(?=[A-Za-z_-]*\d)[\w-]{16,}+(?![.(]))",
    "phone": r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w+])\+[1-9](?:[ .-]?(?:\(\d{1,4}\)|\d)){7,14}+(?!\w)"
    r"|(?<![\w.+-])[2-9]\d\d(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\w-]|\.\d)",
    "ip": r"(?<![\d.])\d{1,3}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}+(?!\.?\d)",
    "ipv6": rf"(?<![\w:.])(?=[0-9A-Fa-f:]{{0,38}}\d)(?:{_GROUPS}{{7}}|(?:{_GROUPS}{{0,5}})?::{_GROUPS}{{0,5}})(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?:(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?|[A-Z0-9]{11,30}+)(?!\w)",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])",
    "written_date": rf"(?<!\w)(?:\d\d? {_MONTH} |{_MONTH} \d\d?, )(?:19|20)\d\d(?!\w)",
    "date": r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])"
    r"|(?<![\w/.-])(?:(?:19|20)\d\d(?:/\d\d/|\.\d\d\.)\d\d|(?:\d\d/\d\d/|\d\d\.\d\d\.|\d\d-\d\d-)(?:19|20)\d\d)(?![\w/-]|\.\d)",
    "card": r"(?<![\w.-])(?:\d{13,19}+|\d{4}(?:(?: \d{4}){2} \d{1,7}+|(?:-\d{4}){2}-\d{1,7}+| \d{6} \d{5}|-\d{6}-\d{5}))(?!\w)",
}
_ANY = "|".join(PATTERNS.values())

#: Days from 1900-01-01 to 2099-12-31 are 17 x 4297.
_DATE_SIDES = (17, 4297)


def _keyed(key: Column, *parts: Column | str | int) -> Column:
    """A keyed hash as hexadecimal digits."""
    values = [part if isinstance(part, Column) else F.lit(str(part)) for part in parts]
    return F.sha2(F.concat_ws("|", key, *(v.cast("string") for v in values), key), 256)


def feistel(left: Column, right: Column, left_size: int | Column, right_size: int | Column, key: Column, kind: str | Column) -> Column:
    """A keyed permutation of the pairs below the two sizes, as a struct of `left` and `right`.

    Each round shifts one side by a hash of the other, modulo its size, which can be undone.
    """

    def number(round_: Column, side: str, value: Column) -> Column:
        return F.conv(F.substring(_keyed(key, kind, side, round_, value), 1, 14), 16, 10).cast("long")

    def both(left: Column, right: Column) -> Column:
        return F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def one_round(pair: Column, round_: Column) -> Column:
        moved = (pair["left"] + number(round_, "l", pair["right"])) % left_size
        return let(moved, lambda moved: both(moved, (pair["right"] + number(round_, "r", moved)) % right_size))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), both(left, right), one_round)


def _permuted(characters: Column, base: int, key: Column, kind: str) -> Column:
    """Another string of as many digits of a base: two to 36 of base 10, up to 24 of base 36."""
    half = F.floor(F.length(characters) / 2).cast("int")
    rest = F.length(characters) - half
    powers = F.array(*(F.lit(base**n) for n in range(19 if base == 10 else 13)))

    def number(digits: Column) -> Column:
        return F.coalesce(F.conv(digits, base, 10).cast("long"), F.lit(0))

    pair = feistel(number(F.substring(characters, F.lit(1), half)), number(F.substring(characters, half + 1, rest)), F.get(powers, half), F.get(powers, rest), key, kind)

    def written(side: Column, n: Column) -> Column:
        return F.lpad(F.lower(F.conv(side.cast("string"), 10, base)), n, "0")

    return let(pair, lambda p: F.concat(written(p["left"], half), written(p["right"], rest)))


def _permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits (two to 36)."""
    return _permuted(digits, 10, key, kind)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """The check sum of a string of digits; `doubled` is 0 if the last digit counts twice, else 1."""
    n = F.length(digits)

    def weigh(total: Column, place: Column) -> Column:
        digit = F.substring(digits, n - place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == doubled, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), weigh)


def _into_format(value: Column, digits: Column) -> Column:
    """The digits put in the places of the value's digits."""
    gaps = F.split(value, r"\d")
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")


def _card(value: Column, key: Column) -> Column:
    def permuted(digits: Column) -> Column:
        body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return let(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))

    return let(F.regexp_replace(value, r"\D", ""), lambda digits: F.when(_luhn_sum(digits, 1) % 10 == 0, _into_format(value, permuted(digits))).otherwise(value))


def _phone(value: Column, key: Column) -> Column:
    """The country code stays where something sets it apart, else the first digit after the plus."""
    code = F.regexp_extract(value, r"^\+(?:\d{1,3}(?:[ .-]|(?=\())|\d)[ .-]?", 0)
    local = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _into_format(local, _permuted_digits(F.regexp_replace(local, r"\D", ""), key, "phone")))


def _ip(value: Column, key: Column) -> Column:
    def permuted(octets: Column) -> Column:
        pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 1 << 16, 1 << 16, key, "ip")
        return let(pair, lambda p: F.concat_ws(".", *(F.floor(p[side] / 256).cast("string") if high else (p[side] % 256).cast("string") for side in ("left", "right") for high in (True, False))))

    return let(F.split(value, r"\.").cast("array<int>"), lambda octets: F.when(F.array_max(octets) < 256, permuted(octets)).otherwise(value))


def _date(value: Column, key: Column) -> Column:
    """Where the year is last, the day is first unless only the month can be."""
    first = F.lit("1900-01-01").cast("date")

    def permuted(day: Column) -> Column:
        low, high = _DATE_SIDES
        pair = feistel(F.floor(day / high), day % high, low, high, key, "date")
        return let(pair, lambda p: (p["left"] * high + p["right"]).cast("int"))

    def late(day: Column) -> Column:
        # only days after the 12th show that the month is first
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), permuted(day), lambda d, _: F.when(F.dayofmonth(F.date_add(first, d)) > 12, d).otherwise(permuted(d)))

    def written(day: Column, form: str) -> Column:
        return _into_format(value, F.date_format(F.date_add(first, day), form))

    year_first, month_first = value.rlike(r"^\d{4}"), F.substring(value, 4, 2) > "12"
    iso = (
        F.when(year_first, F.regexp_replace(value, "[/.]", "-"))
        .when(month_first, F.regexp_replace(value, r"(\d\d).(\d\d).(\d{4})", "$3-$1-$2"))
        .otherwise(F.regexp_replace(value, r"(\d\d).(\d\d).(\d{4})", "$3-$2-$1"))
    )
    return let(
        F.datediff(iso.try_cast("date"), first),
        lambda day: F.when(day.isNull(), value)
        .when(year_first, written(permuted(day), "yyyyMMdd"))
        .when(month_first, written(late(day), "MMddyyyy"))
        .otherwise(written(permuted(day), "ddMMyyyy")),
    )


def _hashed_letters(value: Column, key: Column, kind: str) -> Column:
    """Keyed hash digits, as many as the value has characters."""
    digits = _keyed(key, kind, value)
    return F.substring(F.repeat(digits, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))


def _email(value: Column, key: Column) -> Column:
    """The domain stays, and so do the signs in the name; capitals count as small letters.

    Letters and digits are permuted in blocks of 24, each in a way that depends on what comes before.
    """
    name = F.lower(F.substring_index(value, "@", 1))
    plain = F.regexp_replace(name, "[^a-z0-9]", "")
    starts = F.sequence(F.lit(1), F.greatest(F.length(plain), F.lit(1)), F.lit(24))

    def longer(done: Column, start: Column) -> Column:
        return F.concat(done, _permuted(F.substring(plain, start, F.lit(24)), 36, _keyed(key, done), "email"))

    hidden = F.aggregate(starts, F.lit(""), longer)
    gaps = F.split(name, "[a-z0-9]")
    placed = F.array_join(F.zip_with(gaps, F.split(hidden, ""), lambda gap, letter: F.concat(gap, F.coalesce(letter, F.lit("")))), "")
    return F.concat(F.when(plain == "", name).otherwise(placed), F.lit("@"), F.substring_index(value, "@", -1))


def _ssn(value: Column, key: Column) -> Column:
    """Area numbers go from 001 to 899 without 666."""
    area, group, serial = (F.substring(value, *place).cast("long") for place in ((1, 3), (5, 2), (8, 4)))
    pair = feistel(area - 1 - (area > 666).cast("long"), (group - 1) * 9999 + serial - 1, 898, 99 * 9999, key, "ssn")

    def written(p: Column) -> Column:
        parts = [(p["left"] + 1 + (p["left"] >= 665).cast("long"), 3), (F.floor(p["right"] / 9999) + 1, 2), (p["right"] % 9999 + 1, 4)]
        return F.concat_ws("-", *(F.lpad(part.cast("string"), n, "0") for part, n in parts))

    return let(pair, written)


def _iban(value: Column, key: Column) -> Column:
    """Country and letters stay, the check digits follow from the rest."""

    def remainder(characters: Column) -> Column:
        # letters count as 10 to 35
        return F.aggregate(F.split(characters, ""), F.lit(0), lambda r, c: F.when(c == "", r).when(c < "A", (r * 10 + c.try_cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))

    def permuted(account: Column) -> Column:
        hidden = _into_format(account, _permuted_digits(F.regexp_replace(account, r"\D", ""), key, "iban"))
        return let(hidden, lambda h: F.concat(F.lpad((98 - remainder(F.concat(F.regexp_replace(h, " ", ""), F.substring(value, 1, 2), F.lit("00")))).cast("string"), 2, "0"), h))

    account = F.substring(value, F.lit(5), F.length(value))
    valid = remainder(F.concat(F.regexp_replace(account, " ", ""), F.substring(value, 1, 4))) == 1
    return F.when(valid & account.rlike(r"\d.*\d"), F.concat(F.substring(value, 1, 2), permuted(account))).otherwise(value)


def _ipv6(value: Column, key: Column) -> Column:
    """Written in full, as all spellings of an address have one pseudonym."""
    sides = F.split(value, "::")

    def groups(side: Column) -> Column:
        return F.filter(F.split(F.coalesce(side, F.lit("")), ":"), lambda group: group != "")

    head, tail = groups(sides[0]), groups(F.get(sides, 1))
    missing = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), 8 - F.size(head) - F.size(tail)))

    def words(all_: Column) -> list[Column]:
        return [F.conv(F.concat(F.get(all_, i), F.lpad(F.get(all_, i + 1), 4, "0")), 16, 10).cast("long") for i in range(0, 8, 2)]

    def written(*pairs: Column) -> Column:
        halves = [F.lpad(F.lower(F.hex(pair[side])), 8, "0") for pair in pairs for side in ("left", "right")]
        return F.concat_ws(":", *(F.substring(half, start, 4) for half in halves for start in (1, 5)))

    def permuted(all_: Column) -> Column:
        a, b, c, d = words(all_)
        first = feistel(a, b, 1 << 32, 1 << 32, key, "ipv6")
        return let(first, lambda f: let(feistel(c, d, 1 << 32, 1 << 32, _keyed(key, f["left"], f["right"]), "ipv6"), lambda s: written(f, s)))

    return let(F.concat(head, missing, tail), lambda all_: F.when(F.size(all_) == 8, permuted(all_)).otherwise(value))


def _written_date(value: Column, key: Column) -> Column:
    """The month is written as before, in full or short."""
    forms = {r"^\d+ \w{4,} ": "d MMMM yyyy", r"^\d": "d MMM yyyy", r"^\w{4,} ": "MMMM d, yyyy", "": "MMM d, yyyy"}
    result = value
    for start, form in reversed(forms.items()):
        day = F.date_format(F.try_to_timestamp(value, F.lit(form)), "yyyy-MM-dd")
        result = F.when(value.rlike(start), F.coalesce(F.date_format(_date(day, key).try_cast("date"), form), value)).otherwise(result)
    return result


def _secret(value: Column, key: Column) -> Column:
    hidden, quote = F.regexp_extract(value, r"[\w-]+(?=[\"']?$)", 0), F.regexp_extract(value, r"[\"']?$", 0)
    name = F.substring(value, F.lit(1), F.length(value) - F.length(hidden) - F.length(quote))
    return F.concat(name, _hashed_letters(hidden, key, "secret"), quote)


_BY_KIND: dict[str, Callable[[Column, Column], Column]] = {"email": _email, "secret": _secret, "iban": _iban, "written_date": _written_date, "ipv6": _ipv6, "ssn": _ssn, "phone": _phone, "ip": _ip, "date": _date, "card": _card}


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a value written like one of the patterns; invalid values stay as they are."""
    marks = {
        "email": value.contains("@"),
        "secret": value.rlike("[=:] ?[\"']?[\\w-]{16}"),
        "iban": value.rlike(r"^[A-Z]{2}\d\d"),
        "written_date": value.rlike("[A-Z][a-z]{2}"),
        "ipv6": value.contains(":"),
        "ssn": value.rlike(r"^\d{3}-\d\d-\d{4}$"),
        "phone": value.rlike(r"[(+]|^\d{3}[-. ]\d{3}[-. ]\d{4}$"),
        "ip": value.rlike(r"^\d+(?:\.\d+){3}$"),
        "date": F.length(value) == 10,
    }
    chosen = None
    for kind, mark in marks.items():
        result = _BY_KIND[kind](value, key)
        chosen = F.when(mark, result) if chosen is None else chosen.when(mark, result)
    return chosen.otherwise(_card(value, key))


def pseudonymize_text(text: Column, key: Column) -> Column:
    """A text with all personal values replaced."""
    gaps, values = F.split(text, _ANY), F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    replaced = F.zip_with(gaps, values, lambda gap, value: F.concat(gap, F.when(value.isNull(), F.lit("")).otherwise(pseudonym(value, key))))
    return F.when(text.rlike(_ANY), F.array_join(replaced, "")).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, with pseudonyms in their texts.

    Null and empty texts stay; equal rows stay equal.
    """
    keys = docs.sparkSession.createDataFrame([(key,)], "key string")
    keyed = docs.withColumn("__key", keys.scalar())
    return keyed.withColumn(text_col, pseudonymize_text(F.col(text_col).cast("string"), F.col("__key"))).drop("__key")
