"""Operators over whole tables; all texts and pages are made up."""

import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playpulse.llm import page_text, web_archive
from playpulse.llm.balanced_shards import balanced_shards, longest_first
from playpulse.llm.components import connected
from playpulse.llm.decontamination import find_benchmark_items


def some_words(rng, count):
    return [rng.choice(["the", "of", "and", f"w{rng.randrange(4000)}", f"w{rng.randrange(4000)}"]) for _ in range(count)]


def test_benchmark_items_equal_a_full_search(spark, documents):
    rng = random.Random(8)
    items = [" ".join(some_words(rng, rng.choice([3, 15, 40, 60]))) for _ in range(40)]
    texts = [None, "", " ".join(items[3].split()[:-2])]
    for n in range(120):
        words = some_words(rng, rng.randint(1, 400))
        if n % 3 == 0:
            item = items[n % 40].split()
            item = item if n % 2 else item[rng.randint(0, len(item) // 3) :]
            at = rng.randint(0, len(words))
            words = [*words[:at], *item, *words[at:]]
        texts.append(" ".join(words))

    def runs(words, n):
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    expected = set()
    for doc, text in enumerate(texts, 1):
        for number, item in enumerate(items):
            own = runs(item.split(), min(5, len(item.split())))
            if len(own & runs((text or "").split(), min(5, len(item.split())))) >= 0.8 * len(own):
                expected.add((doc, number))
    table = spark.createDataFrame([*enumerate(items), (77, None), (78, " ")], "item_id long, text string")
    found = find_benchmark_items(documents(texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert find_benchmark_items(documents(texts), table.where("false")).count() == 0


def test_answers_must_occur_as_well(spark, documents):
    item = spark.createDataFrame([(1, "which of these small towns lies highest", "the third one")], "item_id long, q string, a string")
    docs = documents(["which of these small towns lies highest ?", "which of these small towns lies highest : the third one"])
    assert [r.doc_id for r in find_benchmark_items(docs, item, question="q", answer="a").collect()] == [2]


def test_rows_that_share_a_key_match_each_by_itself(spark):
    item = "which of these small towns lies highest above the sea"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [(None, item), (None, f"so {item} then"), (4, item), (4, item), (5, f"{item} {item}"), (6, "none")]
    for parts in (1, 4):
        docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(parts)
        found = [r.doc_id for r in find_benchmark_items(docs, items).collect()]
        assert sorted(found, key=str) == [4, 4, 5, None, None]


def test_shards_are_even_and_keep_equal_texts_together(spark, documents):
    rng = random.Random(6)
    texts = ["x" * rng.randint(0, 500) + str(n) for n in range(2000)] + ["copy " * 20] * 300 + [None] * 5 + [""] * 5
    rows = balanced_shards(documents(texts)).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == len(texts) and max(sizes) - min(sizes) < 500
    assert len({r.shard for r in rows if 2001 <= r.doc_id <= 2300}) == 1
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert balanced_shards(documents([])).count() == 0
    assert longest_first([("a", 5), ("b", 3), ("c", 3), ("d", 2)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_components_of_long_chains(spark):
    links = [(n, n + 1) for n in range(60)] + [(100 + n, 100) for n in range(1, 300)]
    rows = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {n: 0 for n in range(61)} | {100 + n: 100 for n in range(300)}


def test_archives_are_read_back_as_written(spark, scratch):
    web_archive.register(spark)
    payloads = [b"", b"one", b"\r\n\r\n" * 5, bytes(range(256)) * 3000]
    rows = [(f"urn:x:{n}", "response", None, "http://a/ü\r\nb", None, hashlib.sha1(p).hexdigest(), len(p), p) for n, p in enumerate(payloads)]
    rows.append(("urn:x:9", "revisit", None, None, "urn:x:3", rows[3][5], rows[3][6], None))
    spark.createDataFrame(rows, web_archive.SCHEMA).repartition(2).write.format("warc").mode("append").save(f"{scratch}/pages")
    found = spark.read.format("warc").load(f"{scratch}/pages")
    read = {r.record_id: r for r in found.collect()}
    assert [bytes(read[f"urn:x:{n}"].payload) for n in range(4)] == payloads
    assert read["urn:x:9"].refers_to == "urn:x:3" and read["urn:x:9"].payload_length == len(payloads[3])
    assert read["urn:x:0"].target_uri == "http://a/ü%0D%0Ab"
    assert found.where(F.col("record_type") == "revisit").count() == 1
    headers = spark.read.format("warc").schema("record_id string, payload_length long").load(f"{scratch}/pages")
    assert sum(r.payload_length for r in headers.collect()) == sum(map(len, payloads)) + len(payloads[3])


def _record(payload, http=True):
    # Made-up record as other tools write it, with lower-case names and an extra field.
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + payload if http else payload
    head = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:y:{len(payload)}>\r\nX-Extra: 1\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_archives_of_other_tools_whole_and_cut_off(packed):
    records = [_record(b"a" * 10), _record(b"b" * 300_000, http=False), _record(b"c" * 20)]
    parts = [gzip.compress(r) if packed else r for r in records]

    def read(data, **options):
        return [(r["payload_length"], r["payload"]) for r in web_archive.read_records(pa.BufferReader(data), {}, **options)]

    whole = [(10, b"a" * 10), (300_000, b"b" * 300_000), (20, b"c" * 20)]
    assert read(b"".join(parts)) == whole
    assert read(b"".join(parts), with_payload=False) == [(n, None) for n, _ in whole]
    # The last header is incomplete.
    cut = gzip.compress(records[2][:40]) if packed else records[2][:40]
    assert read(b"".join(parts[:2]) + cut) == whole[:2]
    if packed:
        assert read(parts[0] + cut + parts[2]) == [whole[0], whole[2]]


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.train_extractor(spark.createDataFrame([], "page_id long, html string"))


def test_main_text_of_pages_in_several_layouts(trees):
    story = "<h1>A  title</h1><p>First &amp; long enough paragraph, with a <a href='#'>link</a> in it.<p>Second one,<br>broken in two lines, and some more words."
    text = "A title\n\nFirst & long enough paragraph, with a link in it.\n\nSecond one, broken in two lines, and some more words."
    menu = "<ul>" + "<li><a href='#'>Item</a></li>" * 6 + "</ul>"
    pages = [
        f"<html><head><title>T</title></head><body><nav>{menu}</nav><article>{story}</article><footer>&copy; somebody</footer></body></html>",
        f"<body><div id='menu'>{menu}</div><div class='post-content'>{story}</div><div class='comments'><p>I liked this very much, thank you.</p></div>",
        f"<main>{story}<aside>Other things to read</aside></main><form><p>Your address <input></p></form><script>var p = '<p>no</p>';</script>",
    ]
    assert [page_text.main_text(p, trees) for p in pages] == [text] * 3


def test_main_text_of_pages_that_leave_out_the_end_of_the_head(trees):
    head = "<html><head><meta charset='utf-8'><title>T</title><style>p {}</style>"
    story = "<article><h1>A title</h1><p>A paragraph with some words, and a few more of them.</p></article>"
    text = "A title\n\nA paragraph with some words, and a few more of them."
    for start in (f"{head}</head><body>", f"{head}<body>", f"{head}\n<body class='x'>", head):
        assert page_text.main_text(f"{start}{story}", trees) == text
    assert [n.parts for n in page_text.parse("<head><title>T</title>Words without any tag")] == [["Words without any tag"]]


def test_elements_are_compared_with_all_their_siblings():
    for count in (60, 6000):
        nodes = page_text.parse("<article>" + "<p>Some words.</p>\n" * (count - 1) + "<div>Buy this</div></article>")
        shares = {n.tag: row[12] for n, row in zip(nodes, page_text.describe(nodes), strict=True)}
        assert shares["div"] == 1 / count and shares["p"] == (count - 1) / count


def test_formulas_stay_in_their_sentences(trees):
    sides = "<mrow><msup><mi>a</mi><mn>2</mn></msup><mo>+</mo><mspace width='1em'/><mi>b</mi><mo>=</mo><mi>c</mi></mrow>"
    formula = f"<math><semantics>{sides}<annotation encoding='application/x-tex'>a^2+b=c</annotation></semantics></math>"
    page = f"<body><article><h1>A title</h1><p>For all such numbers {formula} holds, as was shown before.</p></article></body>"
    assert page_text.main_text(page, trees) == "A title\n\nFor all such numbers a2+b=c holds, as was shown before."


@pytest.mark.parametrize("tag", "svg script picture button input noscript video iframe".split())
def test_elements_inside_a_sentence_keep_its_paragraph_whole(trees, tag):
    inner = f"<{tag}>" if tag == "input" else f"<{tag}></{tag}>"
    page = f"<body><article><h1>A title</h1><p>See {inner} the picture of it, which was taken long ago.</p></article></body>"
    assert page_text.main_text(page, trees) == "A title\n\nSee the picture of it, which was taken long ago."


def test_main_text_of_odd_pages(trees):
    assert page_text.main_text(None, trees) == page_text.main_text("", trees) == ""
    assert page_text.main_text("<nav><a href='#'>Home</a></nav>", trees) == ""
    deep = "<div>" * 3000 + "<article><p>" + "word " * 200
    assert isinstance(page_text.main_text(deep, trees), str)
    assert len(page_text.main_text("<article>" + "<p>Some words here.</p>" * 20_000 + "</article>", trees).split("\n\n")) == 20_000
