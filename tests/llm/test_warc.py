import gzip
import hashlib
import io

import pytest

from tonkm.llm.warc import page_records, read_archive, read_records, record_bytes, write_archive

BIG = "é" * 700


def archive(spark, rows, folder):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    return read_archive(spark, write_archive(page_records(pages), folder))


def test_every_page_comes_back_and_copies_are_revisits(spark, scratch):
    rows = [(1, "http://a/", BIG, "x"), (2, "http://b/\r\nX: y", BIG, "x"), (7, None, BIG, None), (3, "http://c/", "short", "x"),
            (4, "", "short", "x"), (5, "http://e/", None, "x"), (6, "http://f/", "", "x"), (8, "http://g/", "z" * 3_000_000, "x"),
            (9, "http://h/", "WARC/1.1\r\n\r\n" * 200, "x"), (9, "http://h/", "WARC/1.1\r\n\r\n" * 200, "x")]
    got = archive(spark, rows, f"{scratch}/a").collect()
    assert len(got) == len(rows)
    by_id = {int(r.record_id.split(":")[-1]): r for r in got}
    for page, _, html, _ in rows:
        data, r = (html or "").encode(), by_id[page]
        assert r.payload_digest == hashlib.sha1(data).hexdigest() and r.payload_length == len(data)
        if page in (1, 2):
            assert (r.type, r.refers_to, r.payload) == ("revisit", "urn:page:7", None)
        else:
            assert (r.type, r.refers_to, bytes(r.payload)) == ("response", None, data)
    assert by_id[2].target_uri == "http://b/%0D%0AX:%20y" and by_id[7].target_uri is None


def test_type_predicate_reaches_the_reader(spark, scratch, capfd):
    rows = [(i, "u", BIG if i % 2 else f"{i}" * 600, None) for i in range(1, 21)]
    found = archive(spark, rows, f"{scratch}/b").where("type = 'revisit'")
    assert sorted(int(r.record_id.split(":")[-1]) for r in found.collect()) == list(range(1, 18, 2))
    assert "Filter (" not in found._jdf.queryExecution().executedPlan().toString().split("BatchScan")[0]


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    assert archive(spark, [], f"{scratch}/c").count() == 0


@pytest.mark.parametrize("pack", [b"".join, lambda rs: gzip.compress(b"".join(rs)), lambda rs: b"".join(map(gzip.compress, rs))])
def test_archives_of_other_writers(pack):
    data = pack([record_bytes(f"urn:x:{i}", "http://a/", b"p" * n, "2020-01-01T00:00:00Z") for i, n in enumerate((0, 10, 200_000, 5))])
    assert [len(r[-1]) for r in read_records(io.BytesIO(data), {})] == [0, 10, 200_000, 5]
    assert [r[0] for r in read_records(io.BytesIO(data), {"record_id": {"urn:x:1", "urn:x:3"}})] == ["urn:x:1", "urn:x:3"]


def test_a_damaged_payload_is_an_error():
    data = record_bytes("urn:x:1", "http://a/", b"payload", "2020-01-01T00:00:00Z").replace(b"payload\r", b"pay1oad\r")
    with pytest.raises(ValueError, match="digest"):
        list(read_records(io.BytesIO(data), {}))
