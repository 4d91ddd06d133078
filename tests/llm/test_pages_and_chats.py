"""Operators over pages, conversations, vectors and tokens."""

import hashlib
import os
import random

import numpy as np
import sentencepiece as library

from keyline.llm import chat_format, page_text, sentencepiece, url_filter, vector_search, warc

ARTICLE = "<article class='post'><h1>Title &amp;\n more</h1><p>First <b>bold</b><br>line<p>Second&nbsp;one<ul><li>a<li>b</ul>{}</article>"


def page(body, head="<title>t</title>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def test_main_text(spark):
    around = "<nav>menu</nav><div class='ad'>buy</div>{}<div id='comments'><p>reader</p></div><footer>end</footer>"
    rows = [(1, "http://a.b/1", page(around.format(ARTICLE.format("<form>ask</form><script>x<p>y</script>")))), (2, None, None), (3, "x", "")]
    rows += [(4, "http://a.b/2", "plain < text"), (5, "http://a.b/3", page("<div>only</div><div class='sidebar'>no</div>"))]
    # Twenty pages of a site with the same line beside their own text, and of one with such a line inside the article.
    rows += [(i, f"http://site/{i}", page(f"<div><p>Follow our site</p><p>own {i}</p></div>")) for i in range(10, 30)]
    rows += [(i, f"http://news/{i}", page(f"<p>Menu</p><article><h2>Summary</h2><p>own {i}</p></article>")) for i in range(30, 50)]
    # Names that only mention what is elsewhere on the page, and the title in a header of its own.
    rows += [(6, "http://a.b/4", page("<header>site</header><div class='wrap has-sidebar'><article class='post no-comments'><header class='header'><h1>Title</h1></header><p>text</p><div class='x comments'>reader</div></article></div>"))]
    pages = spark.createDataFrame([(*r, "x", 0) for r in rows], "page_id long, url string, html string, host string, row int")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert got[1] == "Title & more\nFirst bold line\nSecond one\na\nb"
    assert (got[2], got[3], got[4], got[5]) == ("", "", "plain < text", "only")
    assert all(got[i] == f"own {i}" for i in range(10, 30)) and len(got) == len(rows)
    assert all(got[i] == f"Summary\nown {i}" for i in range(30, 50)) and got[6] == "Title\ntext"


def test_main_text_of_a_page_under_many_addresses(spark):
    body = "<div><h1>Title</h1><p>Follow our site</p><p>{}</p></div>"
    rows = [(i, f"http://site/?from={i}", page(body.format("same") + f"<footer>{i}</footer>")) for i in range(30)]
    # On another host the copies lie among articles that share their first lines.
    rows += [(100 + i, f"http://other/{i}", page(body.format(max(i, 20)))) for i in range(35)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert got == {i: "Title\nFollow our site\nsame" for i in range(30)} | {100 + i: str(max(i, 20)) for i in range(35)}


def test_template_is_learned_from_pages_that_mark_their_article(spark):
    line = "<p>Follow our site</p>"
    rows = [(i, f"http://site/{i}", page(f"{line}<article><p>own {i}</p>{line}</article>")) for i in range(20)]
    rows += [(i, f"http://site/{i}", page(f"{line}<p>own <span class='ad'>buy</span>{i}</p>")) for i in range(20, 23)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert got == {i: f"own {i}\nFollow our site" for i in range(20)} | {i: f"own {i}" for i in range(20, 23)}


def test_url_verdicts(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/"), ("block", "net", "/x/")]
    link = "<link rel='canonical' href='{}'>"
    rows = [
        (1, "http://A.bad.com/en/1?q#f", ""),
        (2, "http://www.bad.com/en/1", ""),
        (3, "http://notbad.com/en/", None),
        (4, "https://alias.org/1", page("", link.format("https://alias.net/x/9"))),
        (5, "https://alias.org/2#top", page("", "<meta http-equiv=refresh content='0; url=https://alias.org/1'>")),
        (6, "https://both.org/2", page("", link.format("https://ok.com/") + link.format("https://both.net/x/"))),
        (7, None, None),
        (8, "no scheme", ""),
        (9, "http://com", ""),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, component string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge(pages, url_filter.page_links(pages), rules).collect()}
    assert got == {
        1: ("a.bad.com", "/en/1", "bad.com/en/", "block"),
        2: ("www.bad.com", "/en/1", "www.bad.com/en/", "allow"),
        3: ("notbad.com", "/en/", "com/", "allow"),
        4: ("alias.org", "/1", None, "block"),
        5: ("alias.org", "/2", None, "block"),
        6: ("both.org", "/2", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("com", "", None, "allow"),
    }


def test_relative_page_links(spark):
    cases = {
        "page.html": "http://h/a/b/page.html", "?id=1": "http://h/a/b/c?id=1", "../x": "http://h/a/x", "../../../x/": "http://h/x/",
        "./": "http://h/a/b/", "..": "http://h/a/", "/r/../s?u=../v": "http://h/s?u=../v", "x?u=http://o/": "http://h/a/b/x?u=http://o/",
        "//o/p": "http://o/p", "https://o/p": "https://o/p", "mailto:me": None, "#top": None,
    }
    rows = [(f"http://h/a/b/c?n={i}", page("", f"<link rel=canonical href='{t}'>")) for i, t in enumerate(cases)]
    rows += [("http://h", page("", "<link rel=canonical href='y'>")), ("no scheme", page("", "<link rel=canonical href='y'>"))]
    got = {r.url: r.target for r in url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()}
    want = {f"http://h/a/b/c?n={i}": full for i, full in enumerate(cases.values()) if full}
    assert got == want | {"http://h": "http://h/y"}


def test_chats_read_back(spark):
    # Turns made up to hold the template's own control strings.
    rng = random.Random(6)
    parts = ["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "/", "\n", " ok ", "é🙂", "<\\s>", "[\\\\INST]"]
    rows = [(c, t, rng.choice(["user", "assistant", None, "a</s>b"]), "".join(rng.choices(parts, k=6))) for c in range(40) for t in range(5)]
    rows += [(50, None, "assistant", None), (50, 1, "user", "x"), (50, 1, "user", "x")]
    turns = spark.createDataFrame([(*r, "z") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = {r.conv_id: r for r in chat_format.digests(chat_format.format_conversations(turns)).collect()}
    for c in {r[0] for r in rows}:
        own = sorted((-1 if t is None else t, role or "", text or "") for i, t, role, text in rows if i == c)
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        learned = "".join(text for _, role, text in own if role == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.digests(chat_format.format_conversations(turns.where("conv_id < 0"))).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[:900] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = x.astype(np.float64), 0
    assert set(found) == set(range(0, 3000, 20))
    for q, near in found.items():
        scores = np.zeros(len(exact))
        for d in range(16):
            scores += exact[q, d] * exact[:, d]
        scores[q] = -np.inf
        assert len(near) == 20 and all(abs(scores[v] - s) < 1e-12 for v, s in near)
        best = np.lexsort((np.arange(len(scores)), -scores))[:20].tolist()
        hits += len(set(best) & {v for v, _ in near})
        if q < 900:
            assert [v for v, _ in near] == best
    assert hits >= 0.9 * 20 * len(found)
    assert vector_search.nearest(vectors.where("vec_id > 8999 and vec_id < 9080"), vectors).count() == 0


def test_walks_find_the_nearest_lists():
    rng = np.random.default_rng(4)
    # Two groups far apart, one of them very dense, and equal centroids.
    centroids = np.concatenate([rng.normal(size=(300, 12)), 50 + 1e-3 * rng.normal(size=(200, 12)), np.zeros((40, 12))])
    graph = vector_search.CentroidGraph(centroids, np.full(len(centroids), 7))
    hits = total = 0
    for query in np.concatenate([rng.normal(size=(60, 12)), 50 + 1e-3 * rng.normal(size=(60, 12))]):
        apart = np.sqrt(((centroids - query) ** 2).sum(1))
        near = set(np.flatnonzero(apart <= 1.1 * np.sort(apart)[2]).tolist())
        hits, total = hits + len(near & set(graph.lists_to_read(query, 20, 1.1))), total + len(near)
    assert hits >= 0.97 * total
    # Empty lists are passed until enough vectors are found.
    few = vector_search.CentroidGraph(centroids, np.eye(1, len(centroids), 320, dtype=int)[0] * 30)
    assert few.lists_to_read(centroids[0], 20, 1.0)[-1] == 320


def test_nearest_vectors_inside_a_group_of_near_copies(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(6000, 64))
    x[:2000] = x[0] + 0.01 * rng.normal(size=(2000, 64))
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    # Short lists, so that the group holds more of them than a centroid has close neighbours.
    got = vector_search.nearest(vectors, vectors.where("vec_id < 2000 and vec_id % 20 = 0"), k=20, list_rows=50).collect()
    exact, hits = x.astype(np.float64), 0
    for q in range(0, 2000, 20):
        scores = exact @ exact[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 20 * 100


def test_nearest_vectors_of_queries_in_short_lists(spark):
    rng = np.random.default_rng(12)
    x = 0.01 * rng.normal(size=(1000, 8)) + np.eye(8)[0]
    # Outliers alone or in threes, each far from all others.
    x[:7] = np.eye(8)[1:]
    x[7:9] = x[0]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    for rows, k in ((1000, 20), (15, 14)):
        some = vectors.where(f"vec_id < {rows}")
        got = vector_search.nearest(some, some.where("vec_id < 15"), k=20, list_rows=5).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(15), k)


def test_derived_records(spark):
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n", page("<p>é x</p><a href='y'>z</a>"), 1)]
    rows += [(None, None, None, None, None, 2)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, payload string, plain int")
    made = warc.derive(responses).collect()
    assert sorted(r.warc_type for r in made) == ["conversion"] * 2 + ["metadata"] * 2
    text = next(r for r in made if r.warc_type == "conversion" and r.refers_to)
    assert text.block == "é x\nz" and text.refers_to == "<urn:uuid:1>"
    head, block = text.record.encode().split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert block[: int(fields["Content-Length"])].decode() == text.block and block.endswith(b"\r\n\r\n")
    assert fields["WARC-Block-Digest"] == "sha256:" + hashlib.sha256(text.block.encode()).hexdigest()
    assert fields["WARC-Source-Payload-Digest"] == "sha256:" + hashlib.sha256(rows[0][4].encode()).hexdigest()
    notes = next(r for r in made if r.warc_type == "metadata" and r.refers_to).block
    assert "status: 200\r\n" in notes and "links: 1\r\n" in notes


def _texts():
    rng = random.Random(9)
    odd = ["", " ", "  a  b ", "a\n\nb", "日本語のテキスト 🙂🙂", "\t tab", "x" * 300, "aaaa bbbb   cccc    ", "Hello world, it's 2024!"]
    return odd + ["".join(rng.choices("abc e\nthio. é日", k=40)) for _ in range(300)]


def test_token_ids_equal_the_library(spark):
    raw = sentencepiece.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = library.SentencePieceProcessor(model_proto=raw)
    texts = dict(enumerate([*_texts(), None]))
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_tokens int")
    for r in sentencepiece.tokenize(rows, raw).collect():
        assert r.token_ids == expected.encode(texts[r.doc_id] or "") and r.n_tokens == len(r.token_ids) and r.restored


def test_long_words_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, known = sentencepiece.Model(sentencepiece.read_model(path)), library.SentencePieceProcessor(model_file=path)
    rng = random.Random(3)
    texts = ["a" * 999, "".join(rng.choices("etaoin", k=5000)), "".join(rng.choices("theandhrs\u00e9\u4e2d0", k=700)) + " x", "the" * 400]
    assert [i.tolist() for i in model.encode(texts, {})] == known.encode(texts)
    # One word of a million letters takes seconds, not days.
    assert model.decode(model.encode(["".join(rng.choices("etaoinshr", k=1_000_000))], {})[0])


def test_unclosed_tags_are_read_once():
    assert warc.plain_text("<p>a</p><!-- b <p>c</p>") == "a" and warc.plain_text("a <b>c</b> < d <e") == "a c < d <e"
    for tag in ("<!--", "<p ", "<script>", "<a "):
        assert warc.plain_text("<p>x</p>" + tag * 250_000).startswith("x")


def test_best_paths_equal_the_library():
    """A small unigram model, written by hand as the file format has it."""

    def field(number, data):
        return bytes([number << 3 | 2, len(data)]) + data

    pieces = [("<unk>", 0.0, 2), ("▁", -3.0, 1), ("a", -2.5, 1), ("b", -2.7, 1), ("ab", -4.1, 1), ("▁a", -3.3, 1), ("ba", -3.9, 1), ("aba", -6.2, 1)]
    raw = b"".join(field(1, field(1, p.encode()) + b"\x15" + np.float32(s).tobytes() + b"\x18" + bytes([k])) for p, s, k in pieces)
    raw += field(2, b"\x18\x01") + field(3, field(1, b"identity") + b"\x18\x01\x20\x00")
    model, expected = sentencepiece.Model(raw), library.SentencePieceProcessor(model_proto=raw)
    rng = random.Random(10)
    texts = ["".join(rng.choices("ab c", k=rng.randrange(1, 15))) for _ in range(300)]
    assert [x.tolist() for x in model.encode(texts, {})] == [expected.encode(t) for t in texts]
