import glob
import zipfile

from skyfence.llm import warc


def test_round_trip_with_copies_nulls_and_odd_addresses(spark, tmp_path):
    rows = [(4, "http://a.test/\r\nX: y", "<p>é\r\n\r\n</p>"), (2, None, "<p>é\r\n\r\n</p>"), (2, None, "<p>é\r\n\r\n</p>"), (None, "http://b.test/", None), (9, "http://c.test/", ""), (5, "u", "PK\x05\x06" * 50)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(2)
    warc.write_packages(pages, str(tmp_path / "out"))
    found = warc.read_packages(spark, str(tmp_path / "out")).collect()
    assert sorted((r.record_id, r.record_type, r.refers_to or "") for r in found) == [
        ("urn:page:2", "response", ""), ("urn:page:2", "revisit", "urn:page:2"), ("urn:page:4", "revisit", "urn:page:2"),
        ("urn:page:5", "response", ""), ("urn:page:9", "response", ""), ("urn:page:null", "revisit", "urn:page:9")]
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {"<p>é\r\n\r\n</p>", "", "PK\x05\x06" * 50}
    for package in glob.glob(str(tmp_path / "out/part-*")):
        with zipfile.ZipFile(package) as file:
            assert file.namelist() == [warc.RECORDS, warc.INDEX] and file.testzip() is None


def test_small_payloads_are_all_stored(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "same"), (2, "b", "same")], "page_id long, url string, html string")
    warc.write_packages(pages, str(tmp_path / "out"), least_bytes=5)
    assert warc.read_packages(spark, str(tmp_path / "out")).where("record_type = 'response'").count() == 2


def test_empty_table(spark, tmp_path):
    warc.write_packages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "out"))
    assert warc.read_packages(spark, str(tmp_path / "out")).count() == 0
