"""Format-preserving pseudonyms for personal data: every value is permuted within its own format by a key.

Card numbers, phone numbers, IPv4 addresses and dates are checked first; each valid
value is a number in a range, which a Feistel network permutes.  Equal values get
equal pseudonyms in all documents, different values different ones.  E-mail
addresses keep their domain and get a keyed name.  Column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.tables import read_table

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CARD = r"[0-9]{13,18}"
PHONE = r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}"
ADDRESS = rf"(?:{OCTET}\.){{3}}{OCTET}"
DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
FOUND = rf"(?<![A-Za-z0-9._%+-])(?:{EMAIL}|{ADDRESS}(?![0-9])|{DATE}(?![0-9])|{CARD}(?![0-9]))|{PHONE}(?![0-9])"
#: Days of the calendar's 400-year cycle, as a product of two nearly equal numbers as far as it has them.
CYCLE = (189, 773)


def _keyed(key: Column, *values: Column) -> Column:
    """48 bits of a SHA-256 over the key and the values."""
    return F.conv(F.substring(F.sha2(F.concat_ws(":", key, *[v.cast("string") for v in values]).cast("binary"), 256), 1, 12), 16, 10).cast("long")


def permute(value: Column, low: int, high: int, key: Column) -> Column:
    """A keyed permutation of the numbers from 0 to low * high - 1.

    The number is split into a part below `low` and one below `high`, which are
    shifted in turn by a keyed hash of the other.
    """

    def turn(s: Column, k: Column) -> Column:
        left = F.when(k % 2 == 0, (s["l"] + _keyed(key, k, s["h"])) % low).otherwise(s["l"])
        right = F.when(k % 2 == 1, (s["h"] + _keyed(key, k, s["l"])) % high).otherwise(s["h"])
        return F.struct(left.alias("l"), right.alias("h"))

    start = F.struct((value % low).alias("l"), F.floor(value / low).cast("long").alias("h"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] + s["h"] * low)


def _luhn(digits: Column) -> Column:
    """Luhn sum of a digit string, its last digit counted once."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int") * (k % 2 + 1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: Column) -> Column:
    """Another valid number of the same length and first digit; the check digit is made anew."""
    middle = F.substring(value, F.lit(2), F.length(value) - 2)
    width = F.length(middle)
    moved = F.coalesce(*[F.when(width == n, F.lpad(permute(middle.cast("long"), 10 ** (n // 2), 10 ** (n - n // 2), key).cast("string"), n, "0")) for n in range(11, 17)])
    body = F.concat(F.substring(value, 1, 1), moved)
    return F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))


def _phone(value: Column, key: Column) -> Column:
    """Another number; area codes that start with 0 or 1 and those in use (2 to 9) each stay among themselves."""
    number, used = F.regexp_replace(F.substring(value, F.lit(4), F.length(value)), "[^0-9]", "").cast("long"), 2_000_000_000
    other = F.when(number < used, permute(number, 20_000, 100_000, key)).otherwise(permute(number - used, 80_000, 100_000, key) + used)
    moved = F.lpad(other.cast("string"), 10, "0")
    return F.concat(F.lit("+1 ("), F.substring(moved, 1, 3), F.lit(") "), F.substring(moved, 4, 3), F.lit("-"), F.substring(moved, 7, 4))


def _address(value: Column, key: Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))
    octets = lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])
    return F.element_at(F.transform(F.array(permute(number, 65536, 65536, key)), octets), 1)


def _date(value: Column, key: Column) -> Column:
    """Another date of the same 400-year cycle, counted from 1800; null for a date that is none or outside the years 200 to 9799."""
    days = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1800-01-01").cast("date"))
    place = F.pmod(days, F.lit(CYCLE[0] * CYCLE[1]))
    moved = days - place + permute(place.cast("long"), *CYCLE, key)
    return F.when(value.between("0200", "9800"), F.date_format(F.date_add(F.lit("1800-01-01").cast("date"), moved.cast("int")), "yyyy-MM-dd"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; null if the value is not valid."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    email = F.concat(F.lit("user"), F.substring(F.sha2(F.concat_ws(":", key, F.lower(value)).cast("binary"), 256), 1, 16), F.regexp_extract(value, "@.*$", 0))
    return (F.when(value.contains("@"), email).when(whole(PHONE), _phone(value, key)).when(whole(ADDRESS), _address(value, key))
             .when(whole(DATE), _date(value, key)).when(whole(CARD) & (_luhn(value) % 10 == 0), _card(value, key)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_values) for every row: the text with pseudonyms, and how many values were replaced.

    Values that are not valid stay and don't count.  A null text stays null, with no values.
    """
    text = F.col("text")
    values = F.when(text.rlike(FOUND), F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))).otherwise(F.array().cast("array<string>"))
    found = docs.select("doc_id", "text", F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, F.lit(key)).alias("new"))).alias("found"))
    gaps = F.split(text, FOUND)
    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size("found")), "found", lambda gap, value: F.concat(gap, F.coalesce(value["new"], value["old"])))
    changed = F.concat(F.array_join(pairs, ""), F.element_at(gaps, -1))
    n_values = F.size(F.filter("found", lambda v: v["new"].isNotNull())).cast("long")
    return found.select("doc_id", F.when(F.size("found") > 0, changed).otherwise(text).alias("text"), n_values.alias("n_values"))


def document_pseudonyms(spark: SparkSession, folder: str, key: str = "change this key") -> DataFrame:
    """All documents with their personal data under pseudonyms."""
    return pseudonymise(read_table(spark, folder, "documents"), key)
