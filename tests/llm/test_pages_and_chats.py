"""Web archives read back as written, and conversations from every side."""

from __future__ import annotations

import random
from revsift.llm import web_archives as W


def test_archives_return_what_was_written(spark, scratch):
    rng = random.Random(9)
    long = "".join(rng.choices("WARC/1.1\r\n\r\né", k=150_000))
    html = ["<p>a</p>", None, "", "<p>a</p>", long, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", "<p>a</p>", long]
    rows = [(i, None if i == 2 else f"http://h/{i}\r\nX: y", text, "x") for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    W.write_archives(pages, f"{scratch}/pages")
    got = {r["page_id"]: r for r in W.read_archives(spark, f"{scratch}/pages").collect()}
    assert sorted(got) == list(range(len(html)))
    kept = {text or "": i for i, text in enumerate(html)}
    for i, text in enumerate(html):
        payload, row = (text or "").encode(), got[i]
        first = kept[text or ""] == i
        assert row["complete"] and row["record_type"] == ("response" if first else "revisit")
        assert row["refers_to"] == (None if first else kept[text or ""])
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), W.payload_digest(payload))
        assert row["payload"] == (payload if first else None)


def test_repeated_and_missing_page_ids(spark, scratch):
    long, other = "é" * 100_000, "b" * 150_000
    rows = [(5, "u", long), (5, "u", long), (5, "v", other), (3, "u", long), (None, "u", other), (None, "u", "c"), (None, "u", "c")]
    W.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/pages")
    got = W.read_archives(spark, f"{scratch}/pages").collect()
    assert all(r["complete"] for r in got)
    want = [(5, None, long), (5, None, long), (5, None, other), (3, 5, long), (None, 5, other), (None, None, "c"), (None, None, "c")]
    assert sorted(map(str, ((r["page_id"], r["refers_to"], r["payload_digest"]) for r in got))) == sorted(
        str((page, refers, W.payload_digest(text.encode()))) for page, refers, text in want
    )
    assert sorted(len(r["payload"]) for r in got if r["payload"]) == [1, 1, 150_000, 200_000, 200_000]


def test_missing_segments_are_noticed(spark, scratch):
    records = list(W.page_records(5, "http://h/", b"z" * 1000, None, "2024-01-01T00:00:00Z", segment_bytes=300))
    lost = [b"\r\n\r\n".join([*records[:1], *records[2:], b""])]
    rows = spark.createDataFrame([(bytearray(lost[0]),)], "value binary").selectExpr("cast(value as string) value")
    rows.write.option("lineSep", "\n").text(f"{scratch}/lost")
    row = W.read_archives(spark, f"{scratch}/lost").first()
    assert row["page_id"] == 5 and not row["complete"]


def test_archives_of_other_writers(spark, scratch):
    """Made-up records with the usual names, one of them in two segments."""
    first, second = (f"urn:uuid:0000000{k}-1111-2222-3333-444444444444" for k in (1, 2))

    def record(kind, name, block, **headers):
        fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **{k.replace("_", "-"): v for k, v in headers.items()}}
        return "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + f"Content-Length: {len(block)}\r\n\r\n{block}"

    records = [
        record("warcinfo", "urn:uuid:0", "software: other"),
        record("response", first, "HTTP/1.1 200 OK\r\n\r\nHello ", WARC_Segment_Number=1, WARC_Target_URI="http://h/"),
        record("continuation", "urn:uuid:9", "there", WARC_Segment_Number=2, WARC_Segment_Origin_ID=f"<{first}>", WARC_Segment_Total_Length=30),
        record("revisit", second, "HTTP/1.1 200 OK\r\n\r\n", WARC_Refers_To=f"<{first}>"),
    ]
    spark.createDataFrame([("\r\n\r\n".join([*records, ""]),)], "value string").write.option("lineSep", "\n").text(f"{scratch}/other")
    rows = {r["record_id"]: r for r in W.read_archives(spark, f"{scratch}/other").collect()}
    assert set(rows) == {first, second} and {r["page_id"] for r in rows.values()} == {None}
    assert rows[first]["payload"] == b"Hello there" and rows[first]["complete"] and rows[first]["url"] == "http://h/"
    assert rows[second]["refers_to_record"] == first and rows[second]["refers_to"] is None
    W.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert W.read_archives(spark, f"{scratch}/none").collect() == []


def test_ordinary_long_pages_are_cut_into_segments():
    records = list(W.page_records(5, "http://h/", b"z" * 40_000, None, "2024-01-01T00:00:00Z"))
    assert [b"WARC-Type: continuation" in record for record in records] == [False, True, True]


def test_broken_chunks():
    body = bytes(range(256)) * 100
    assert W.unchunked(W.chunked(body)) == body and W.unchunked(W.chunked(b"")) == b""
    assert W.unchunked(W.chunked(body)[:-9000]) is None and W.unchunked(b"zz\r\n") is None


def _perspectives_by_hand(turns):
    """The same from plain lists: the whole dialogue as each participant sees it, and what is learned."""
    want = {}
    for conv in {t[0] for t in turns}:
        own = sorted(t[1:] for t in turns if t[0] == conv)
        for speaker in {role for _, role, _ in own} - {"system"}:
            name = lambda role: "system" if role == "system" else "assistant" if role == speaker else f"user {role}"
            text = "".join(f"<|{name(role)}|>\n{words}\n" for _, role, words in own)
            want[conv, speaker] = (text, [words for _, role, words in own if role == speaker], len(own))
    return want
