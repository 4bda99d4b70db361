"""Leaks, personal data, page text and archives on small made-up rows."""

import random
import re
import time

from pyspark.sql import functions as F

from propgrid.llm.decontaminate import benchmark_passages, best_match, drop_contaminated, letter_masks, pieces, untold_items
from propgrid.llm.html_text import page_texts, visible_text
from propgrid.llm.personal_data import base_spans, email_spans, fit_spans, mask_spans, personal_spans
from propgrid.llm.warc import parse_record, read_archives, read_members, record, write_archives


def _distance(item, text):
    """Smallest edit distance between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_table():
    random.seed(1)
    for _ in range(300):
        item = "".join(random.choices("abc ", k=random.randint(1, 90)))
        text = "".join(random.choices("abc ", k=random.randint(0, 60)))
        assert best_match(letter_masks(item), len(item), text)[0] == _distance(item, text)


def test_pieces_cover_the_item():
    assert "".join(p for _, p in pieces("abcdefghij", 3)) == "abcdefghij" and len(pieces("abcdefghij", 3)) == 4


def test_benchmark_passages(spark, docs_of):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill"
    edited = item.replace("quick", "quack").replace("wizards", "wizard")
    bench = spark.createDataFrame([(1, item.upper()), (2, "too short"), (3, None), (4, "")], "item_id long, text string")
    docs = docs_of((1, f"before {item} after"), (2, f"x\n{edited}  y"), (3, item[:40]), (4, None), (5, ""),
                   (None, item.replace(" ", "\n")), (6, "too short"))
    hits = {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(docs, bench).collect()}
    assert hits == {(1, 1, 0), (2, 1, 2), (None, 1, 0)}
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {3, 4, 5, 6}
    assert benchmark_passages(docs, bench.where("false")).count() == 0


def test_short_benchmark_items(spark, docs_of):
    item = "What is the capital of Australia?"
    bench = spark.createDataFrame([(1, item), (2, "is it an art"), (3, "too short"), (4, "水の沸点は何度")],
                                  "item_id long, text string")
    docs = docs_of((1, f"Quiz: {item} Canberra."), (2, "this is it an artist"), (3, "too short"), (4, "問題水の沸点は何度ですか"),
                   (5, item.replace("capital", "capitol")), (6, "Is it  an art?"))
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_passages(docs, bench).collect()} == {
        (1, 1, 0), (4, 4, 0), (6, 2, 0)}
    assert [r.item_id for r in untold_items(bench).collect()] == [3]


def test_email_spans_match_the_plain_pattern():
    random.seed(2)
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(random.choices("a1.@-_ é", k=random.randint(0, 25)))
        assert list(email_spans(text)) == [m.span() for m in plain.finditer(text)], text


def test_personal_spans(docs_of):
    # Invented addresses, numbers and credentials.
    text = "é me@x.org 10.0.0.1, 4111 1111 1111 1111, +1 (212) 555-0100, 999.1.1.1"
    secret = "use password=9f8e7d6c5b4a39281706 now"
    kinds = [k for _, k, _ in base_spans(text)]
    assert kinds == [0, 1, 2, 3] and base_spans(text)[0] == (2, 0, 10)
    docs = docs_of((1, text), (2, secret), (3, None), (4, "plain words"), *((10 + i, secret.replace("9f", f"{i:02d}"))
                                                                          for i in range(20)))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_spans(docs, fit_spans(docs)).collect()}
    assert found[3] == found[4] == [] and len(found[1]) == 4
    assert mask_spans(secret, found[2]) == "use password=<secret> now"


def test_rare_credentials_of_a_large_corpus(spark):
    # Invented credentials in the 20 last of 20,100 documents, in the order of their hashed ids.
    last = [r.doc_id for r in spark.range(20_100).toDF("doc_id").orderBy(F.xxhash64("doc_id").desc()).limit(20).collect()]
    secret = F.concat(F.lit("use password=9f8e7d6c5b4a392817"), F.col("doc_id"))
    docs = spark.range(20_100).toDF("doc_id").withColumn(
        "text", F.when(F.col("doc_id").isin(last), secret).otherwise("plain words"))
    found = personal_spans(docs, fit_spans(docs)).where("size(spans) > 0").collect()
    assert sorted(r.doc_id for r in found) == sorted(last)


def test_page_text_layout(spark):
    html = """<!doctype html><head><title>t</title><style>p{}</style></head><body><h1>A  <b>big</b> title</h1>
      <p>one<p>two<br>three &amp; four<div hidden>no</div><div style="display:none">no</div>
      <ol><li>first<li>second</ol><table><tr><th>Name<th>n<tr><td>fig<td>12</table><script>"<p>"</script>end"""
    assert visible_text(html) == ("A big title\n\none\n\ntwo\nthree & four\n\n1. first\n2. second\n\n"
                                  "Name  n\nfig   12\n\nend")
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert visible_text("a < b <") == "a < b <" and visible_text("<p") == "<p"
    pages = spark.createDataFrame([(1, None), (2, ""), (2, "<p>x"), (None, "y")], "page_id long, html string")
    assert sorted((str(r.page_id), r.text) for r in page_texts(pages).collect()) == [
        ("1", ""), ("2", ""), ("2", "x"), ("None", "y")]


def test_page_text_after_an_open_head():
    assert visible_text("<html><head><title>T</title><p>Hello</html>") == "Hello"
    assert visible_text("<head><meta charset=utf-8><style>p{}</style>\nHello <b>you</b>") == "Hello you"
    assert visible_text("<head><noscript><p>no</p></noscript><title>no</title></head><body>yes") == "yes"


def test_page_text_of_drawings_and_formulas():
    chart = "<svg><title/><desc>no</desc><defs/><path d='M0'/><text x=1>Sales</text><text>2024</text></svg>"
    assert visible_text(f"<p>Chart {chart} end") == "Chart\nSales\n2024\nend"
    assert visible_text("so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>.") == "so x=2."


def test_stray_quotes_do_not_hide_text():
    assert visible_text('a<img alt="5" screen">b<img alt="6" screen">c') == "abc"
    assert visible_text("""<a title="x > y" href=it's>one</a> <a title = '>'>two</a> <a b="c>three""") == "one two three"
    assert visible_text('<p title="a" hidden">shown<p title="a" hidden>no') == "shown"


def test_archives_round_trip(spark, tmp_path):
    big = "é" + "".join(random.Random(3).choices("abcdef", k=300_000))
    rows = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "u", big), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "archives")
    write_archives(pages, folder)
    found = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert len(found) == 6 and all(r.intact for r in found.values())
    assert found["1"].record_type == "response" and bytes(found["1"].payload) == b"same"
    assert found["3"].refers_to == "1" and found[None].refers_to == "1" and found["3"].payload_bytes == 4
    assert found["4"].refers_to == "2" and found["2"].payload_bytes == 0
    assert bytes(found["5"].payload).decode() == big


def test_members_with_padding():
    two = [record(i, "u", b"x" * i, None, "2024-01-01T00:00:00Z") for i in (1, 2)]
    assert len(list(read_members(memoryview(two[0] + b"\0\0" + two[1] + b"\0")))) == 2


def test_deeply_nested_pages_take_little_time():
    started = time.process_time()
    assert visible_text("<p>a" + "<div>" * 50_000 + "x").split() == ["a", "x"]
    assert visible_text("<object><div>" * 20_000 + "x") == ""
    assert time.process_time() - started < 20


def test_long_runs_of_digits_are_no_addresses():
    digits = "1" * 5000
    assert base_spans(f"{digits}.1.1.1 and 1.2.3.4") == [(5011, 1, 5018)]
    assert base_spans("0" * 5000 + "9.1.1.1") == [(0, 1, 5007)]


def test_records_of_other_writers():
    # Made-up records as other programs write them: without a payload digest, and of other types.
    def framed(block, **fields):
        head = "".join(f"{k.replace('_', '-')}: {v}\r\n" for k, v in fields.items())
        return f"WARC/1.0\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    name = "<urn:uuid:1>"
    info = parse_record(framed(b"software: x\r\n\r\nmore", WARC_Type="warcinfo", WARC_Record_ID=name))
    assert info[:4] == (name, "warcinfo", None, None) and info[-2:] == (None, b"software: x\r\n\r\nmore")
    http = framed(b"GET / HTTP/1.1\r\nHost: a\r\n\r\nbody", WARC_Type="request", WARC_Record_ID=name,
                  Content_Type="application/http; msgtype=request", WARC_Payload_Digest="md5:abc")
    assert parse_record(http)[-4:] == (4, "abc", None, b"body")
    seen = parse_record(framed(b"", WARC_Type="revisit", WARC_Record_ID=name, WARC_Refers_To="<urn:uuid:0>"))
    assert seen[3:] == ("<urn:uuid:0>", None, None, True, None)
