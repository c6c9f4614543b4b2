import re

from pyspark.sql import functions as F

from skyfence.llm import pseudonyms

# All numbers and addresses are made up for the tests.


def replaced(spark, *texts):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymise(docs, "k").orderBy("doc_id").collect()]


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0


def test_permutation_is_one_to_one(spark):
    moved = spark.range(7 * 11).select(pseudonyms.permute(F.col("id"), 7, 11, F.lit("k")).alias("p")).collect()
    assert sorted(r.p for r in moved) == list(range(77)) and [r.p for r in moved] != list(range(77))


def test_formats_stay_and_equal_values_stay_equal(spark):
    card, phone, address, date = "4111111111111111", "+1 (212) 555-0100", "192.168.10.20", "2024-02-29"
    a, b, c, d = replaced(spark, f"é {card}, {phone}; {address} on {date}.", f"{date} {card}", None, "")
    assert re.fullmatch(r"é 4\d{15}, \+1 \([2-9]\d\d\) \d{3}-\d{4}; [\d.]+ on \d{4}-\d\d-\d\d\.", a)
    assert not any(v in a for v in (card, phone, address, date)) and luhn(a[2:18])
    assert b == f"{a[-11:-1]} {a[2:18]}" and c is None and d == ""


def test_phone_numbers_with_any_area_code(spark):
    phones = ["+1 (017) 555-0113", "+1 (000) 000-0000", "+1 (199) 555-0142", "+1 (200) 000-0000", "+1 (999) 999-9999"]
    docs = spark.createDataFrame([(1, " and ".join(phones))], "doc_id long, text string")
    row = pseudonyms.pseudonymise(docs, "k").first()
    moved = row.text.split(" and ")
    assert row.n_values == len(set(moved)) == 5 and not set(moved) & set(phones)
    assert all(re.fullmatch(r"\+1 \([01]\d\d\) \d{3}-\d{4}", m) for m in moved[:3])
    assert all(re.fullmatch(r"\+1 \([2-9]\d\d\) \d{3}-\d{4}", m) for m in moved[3:])


def test_what_is_not_valid_stays(spark):
    text = "4111111111111112 2023-02-30 999.1.1.1 12345"
    assert replaced(spark, text) == [text]


def test_addresses_keep_their_domain(spark):
    assert re.fullmatch(r"to user[0-9a-f]{16}@mail.example.com!", replaced(spark, "to Jo.Doe+x@mail.example.com!")[0])


def test_very_long_domain(spark):
    text = "x@a" + ".a" * 20_000
    assert replaced(spark, text)[0].endswith("@a" + ".a" * 20_000)


def test_dates_of_different_centuries_stay_different(spark):
    moved = replaced(spark, "1624-05-01 2024-05-01 2424-05-01")[0].split()
    assert 1400 <= int(moved[0][:4]) < 1800 <= int(moved[1][:4]) < 2200 <= int(moved[2][:4]) < 2600


def test_only_replaced_values_count(documents):
    found = pseudonyms.pseudonymise(documents([(1, "2023-02-30 4111111111111112 0001-01-01 2024-02-29"), (1, None), (None, "10.0.0.1"), (None, "10.0.0.1")]), "k")
    assert found.columns == ["doc_id", "text", "n_values"]
    assert sorted((r.doc_id or 0, r.n_values) for r in found.collect()) == [(0, 1), (0, 1), (1, 0), (1, 1)]
    assert pseudonyms.pseudonymise(documents([]), "k").count() == 0
