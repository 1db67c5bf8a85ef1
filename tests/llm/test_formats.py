"""Personal data, web archives, page text and packing."""

import base64
import gzip
import hashlib
import re
import time
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from railpulse.llm import archives, html_text, packing
from railpulse.llm import personal_data as pd
from railpulse.session import fresh_path

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _is_valid(kind, found):
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "card":
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits[::-1]))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": all(int(p) < 256 for p in found.split(".")) if kind == "ip" else 0,
            "phone": 8 <= len(digits) <= 15}[kind]


def test_known_formats_match_plain_expressions(texts):
    # Made-up contact data in awkward places.
    values = [None, "", "é a@b.c_d@e.f x@y, q@@r.s", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.004.",
              "4444 3333 2222 1111 and 4444-3333-2222-1112 4444333322221111-", "+1 (842) 555-6448,+12",
              "x+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 +44 20 7946 0000\n", "a" * 50_000, "7 " * 20_000,
              "mail me at a.b-c@mail.example.com. " * 300]
    found = {r.doc_id: r for r in pd.find_personal_data(texts(values)).collect()}
    for k, text in enumerate(values):
        assert [tuple(s) for s in found[k].known] == [
            (kind, m.start(), m.end()) for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if _is_valid(kind, m[0])]


def test_contexts_reveal_unknown_identifiers(texts):
    # Made-up addresses; the last identifier has no known format.
    known = [f"filler{k} contact: user{k}@mail.example.com thanks" for k in range(12)]
    docs = texts([*known, "filler contact: desk-4471/b thanks", "room desk-99/c is free"])
    found = {r.doc_id: r for r in pd.find_personal_data(docs).collect()}
    assert [tuple(s) for s in found[12].spans] == [("email", 16, 27)]
    assert found[12].known == [] and found[13].spans == []


def test_long_chains_of_contexts_are_followed(texts):
    # Made-up addresses and identifiers; each group shares a context with the one before.
    values = [f"froma user{k}@mail.example.com toa" for k in range(12)]
    for before, after in zip("abcde", "bcdef", strict=True):
        for k in range(5):
            name = f"{after}x-{k}"
            values += [f"from{before} {name} to{before}"] + [f"from{after} {name} to{after}"] * 3
    found = pd.find_personal_data(texts(values)).collect()
    assert all(len(row.spans) == 1 for row in found)


def test_archives_round_trip(spark):
    big, other = "<p>é</p>" * 200, "<b>\r\n\r\n</b>" * 150
    rows = [(1, "http://a/\n", big), (2, None, big), (3, "u", "small"), (4, "u", "small"),
            (5, "u", None), (6, "u", other), (7, "u", big), (8, "u", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    written = archives.write_archives(pages, fresh_path(spark, "archives"), archive_bytes=800)
    counts = [r.records for r in written.collect()]
    assert sum(counts) == len(rows) and len(counts) > 2 and max(counts) > 1
    found = {int(r.page): r for r in archives.read_archives(written).collect()}
    for page, _, html in rows:
        record, payload = found[page], (html or "").encode()
        again = page in (1, 2)
        assert record.record_type == ("revisit" if again else "response")
        assert record.refers_to == ("7" if again else None)
        assert record.payload_bytes == len(payload)
        assert record.payload == (None if again else payload)
    assert archives.read_archives(written.limit(0)).count() == 0


def test_zip64_members(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as file:
        for name in ("one", "two"):
            with file.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
                member.write(name.encode() * 5)
        file.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    raw = path.read_bytes()
    # The same archive with a 64-bit end record, as files of over 4 GB have it.
    end = raw.rfind(b"PK\x05\x06")
    size, at = (int.from_bytes(raw[end + k:end + k + 4], "little") for k in (12, 16))
    wide = (b"PK\x06\x06" + (44).to_bytes(8, "little") + bytes(12) + (3).to_bytes(8, "little") * 2
            + size.to_bytes(8, "little") + at.to_bytes(8, "little"))
    locator = b"PK\x06\x07" + bytes(4) + end.to_bytes(8, "little") + (1).to_bytes(4, "little")
    short = raw[end:end + 12] + b"\xff" * 8 + raw[end + 20:]
    for data in (raw, raw[:end] + wide + locator + short):
        found = archives.members(pa.PythonFile(pa.BufferReader(data)))
        assert set(found) == {"one", "two"}
        assert all(data[a:a + n] == name.encode() * 5 for name, (a, n) in found.items())
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.members(pa.PythonFile(pa.BufferReader(b"nothing")))


def _foreign_record(kind, body, http=True, **fields):
    """A made-up record as other tools write it: own ids, no digest unless given."""
    block = (b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\n" if http else b"") + body
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{kind}>", "Content-Length": len(block),
            "Content-Type": "application/http;msgtype=response" if http else "text/plain", **fields}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_tools(spark, tmp_path):
    body = b"<p>one</p>\r\n\r\nWARC/1.0\r\n" * 3
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    records = [_foreign_record("warcinfo", b"software: other", http=False),
               _foreign_record("response", body, **{"WARC-Payload-Digest": f"sha1:{digest}",
                                                    "WARC-Target-URI": "<http://example.com/a>"}),
               _foreign_record("revisit", b"", **{"WARC-Payload-Digest": f"sha1:{digest}"})]
    path = tmp_path / "other.wacz"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("archive/a.warc.gz", b"".join(map(gzip.compress, records)))
        archive.writestr("archive/b.warc", _foreign_record("resource", b"", http=False))
        archive.writestr("indexes/index.cdx", "com,example)/a 20240101000000 {}")
    got = archives.read_archives(spark.createDataFrame([(str(path),)], "archive string")).collect()
    sha1 = hashlib.sha1(body).hexdigest()
    assert [tuple(r)[1:] for r in got] == [
        ("warcinfo", None, b"software: other", 15, hashlib.sha1(b"software: other").hexdigest(), None),
        ("response", "http://example.com/a", body, len(body), sha1, None),
        ("revisit", None, None, None, sha1, None),
        ("resource", None, b"", 0, hashlib.sha1(b"").hexdigest(), None)]
    assert got[0].page == "urn:uuid:warcinfo"


def test_page_text():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar">
      <header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><script>var t="</p>";</script>
      <div class="cookie-notice">We use cookies</div>
      <article><header><h1>Big &amp; new</h1></header><p>One <b>b</b>old   word<br>and line
      <p>Second &eacute; a &lt; b<div class="ad">Buy</div><form>Name <input></form><p>End.</p>
      <section id="comments"><p>Nice post, thank you all so much!</p></section></article>
      <aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert html_text.main_text(page) == "Big & new One bold word and line Second é a < b End."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_labels_of_wrappers_do_not_hide_the_article():
    body = "Running text of the story. " * 8
    comments = "<div class=comments><article class=comment><p>Nice post!</article></div>"
    for start, end in (("<div class='with-sidebar'><article>", "</article></div>"),
                       ("<article class='post category-social'>", "</article>")):
        page = f"<body><div class=sidebar>More</div>{start}<p>{body}</p>{comments}{end}{comments}"
        assert html_text.main_text(page) == body.strip()
    page = f"<body><div id=social-page><main><p>{body}</p></main></div>"
    assert html_text.main_text(page) == body.strip()


def test_page_without_an_article_element():
    body = "<p>" + "Running text of the story. " * 8
    page = (f"<body><div>Site <a href=x>home</a></div><ul><li><a>One</a><li><a>Two</a></ul>"
            f"<div id=story><h2>Head</h2>{body}<p>Short end.</div><div class=comments>{body}</div>")
    text = html_text.main_text(page)
    assert text.startswith("Head Running") and text.endswith("Short end.")
    assert text.count("Running") == 8


def _cheapest(ends, penalties, window):
    points, best = [0, *ends], [0.0]
    for k in range(1, len(points)):
        costs = []
        for j in range(k):
            size = points[k] - points[j]
            if size <= window:
                costs.append(best[j] + window - size)
        best.append(min(costs) + penalties[k - 1])
    return best[-1]


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(60):
        ends = np.cumsum(rng.integers(1, 12, 40))
        penalties = rng.choice([0.0, 2.0, 9.0], 40)
        cuts = packing.choose_cuts(ends, penalties, 32)
        cost = 0.0
        for start, end in zip([0, *cuts], cuts, strict=False):
            size = end - start
            assert size <= 32
            cost += 32 - size + penalties[list(ends).index(end)]
        assert np.isclose(cost, _cheapest(ends.tolist(), penalties, 32))


def test_packing_round_trip(texts, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "STREAM_TOKENS", 5000)
    values = [None, "", "a  b   c \n d\t e", "don't x's, é¿que? <|endoftext|> y", "word " * 9000,
              "x" * 5000, *(f"Line {k}. And more, {k * k}!\n" * (k % 40) for k in range(150))]
    rows = packing.pack_documents(texts(values), tokenizer_path).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
        assert row.ids_crc32 == zlib.crc32(np.array(row.tokens, "<u4").tobytes())
    for k, text in enumerate(values):
        ids = [t for row in sorted(pieces[k], key=lambda r: r.start) for t in row.tokens]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert {row.doc_tokens for row in pieces[k]} == {len(ids)}
    padding = 0
    for found in sequences.values():
        end = 0
        for row in sorted(found, key=lambda r: r.offset):
            assert row.offset == end
            end += row.length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.03 * 2048 * len(sequences)




def test_malformed_pages_take_time_in_proportion():
    # A page of 100,000 such tags would take hours if each were searched to the page's end.
    start = time.monotonic()
    for page in ("<a " * 100_000, "<div>" * 50_000 + "</section>" * 50_000,
                 '<a href="x ' * 100_000, "<article>" * 50_000 + "text" + "</article>" * 50_000):
        html_text.main_text(page)
    assert time.monotonic() - start < 60
    assert html_text.main_text("<p>" + "Some text before the tag. " * 5 + "<a href='x' <b>and after</b>"
                               ).endswith("and after")
