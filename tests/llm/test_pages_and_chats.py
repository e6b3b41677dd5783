"""Page text, archive audits, nearest neighbours and chats. All pages and turns are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from caisse.llm import chat_format, nearest, page_text, warc_audit

PAGE = ('<body><div id="top">Site Name</div><nav><a>menu {i}</a></nav><div><h2>Title {i}</h2><p>a&amp;b  {i} &lt;i<br>c<p>Join our list today.</p>'
        '<ul><li>one {i}<li>more</ul></div><div class="comments">hey {i}</div><form>send {i}</form>')


def test_template_is_left_out(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", PAGE.format(i=i)) for i in range(8)] + [(8, None, None), (9, "x", "plain <b>te</b>xt")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_text(spark, pages).collect()}
    assert texts[3] == "Title 3\na&b 3 <i c\none 3"
    assert texts[8] == "" and texts[9] == "plain text"


def test_template_goes_only_where_it_stands(spark):
    page = '<body class="{c}"><div>Our site</div><article><h2>Introduction</h2><p>Story {i}</p>{more}<p>Our site</p><h2>End</h2></article><div>Rights reserved</div>'
    bare = '<body class="bare"><div><div>Our site</div><h1>Item {i}</h1><p>Our site {i}</p></div>'
    rows = [(i, f"http://host/{i}", page.format(c="x", i=i, more=f"<p>more {i}</p>" * (i % 3)), "mine") for i in range(9)]
    rows += [(i, f"http://host/{i}", bare.format(i=i), "mine") for i in range(9, 15)]
    rows += [(i, "http://copies/", page.format(c="x", i=1, more=""), "mine") for i in range(15, 25)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, template string")
    texts = {r.page_id: r.text for r in page_text.extract_text(spark, frame).where("template = 'mine'").collect()}
    assert texts[4] == "Introduction\nStory 4\nmore 4\nEnd"
    assert texts[10] == "Item 10\nOur site 10"
    assert texts[20] == "Introduction\nStory 1\nOur site\nEnd"


def test_deep_pages_hide_what_is_no_content():
    deep = "<div>" * 62 + "<script>var x=1</script><nav><nav>menu</nav>more</nav>text" + "</div>" * 62
    assert page_text.main_text(deep) == "text"
    assert page_text.main_text("<div><nav>" + "<div>" * 90 + "a" + "</div>" * 90 + "b</nav>text</div>") == "text"


def test_article_text_is_whole_and_broken_pages_are_read():
    assert page_text.main_text("<div>x</div><article><header>H</header><p>one <i>two</i>\n three<p>four<aside>ad</aside></article><footer>f") == "H\none two three\nfour"
    assert page_text.main_text("<div>" * 3000 + "deep") == "deep"
    assert page_text.main_text("<script>var t='</p>'</script><!-- no --><p>a < b &#233;") == "a < b é"


def test_names_that_only_contain_a_slot_name_hide_nothing():
    assert page_text.main_text('<body class="no-sidebar"><div class="layout has-sidebar"><p>text</p></div><div class="site-footer">f</div><div class="related-posts">r</div>') == "text"
    assert page_text.main_text('<article class="post comments"><h2 id="related-work">Related work</h2><h2 id="comments">Comments</h2><section id="ad-hoc-queries">q</section>') == "Related work\nComments\nq"
    assert page_text.main_text('<body class="sidebar"><form class="sidebar"><nav>n</nav><article>text</article></form>') == "text"
    assert page_text.main_text('<article>text</article><div class="related"><article>teaser</article></div>') == "text"


def test_trees_match_in_order():
    a, b = page_text.parse("<div><p>x</p><ul></ul><p>y</p></div>"), page_text.parse("<div><p>z</p><p>y</p></div>")
    (size, same), pairs = page_text.match_trees(a, b)
    assert size == len(pairs) == 4 and same == 1
    assert [x.said for x, y in pairs if x.said == y.said] == ["y"]


def test_long_pages_match_like_short_ones():
    def page(before, after):
        return page_text.parse("<div>" + "".join(f"<p>{before} {after} {i}</p>" for i in range(before)) + "<ul>site</ul>" + "".join(f"<p>{after} {before} {i}</p>" for i in range(after)) + "</div>")

    for times in (1, 40):
        (size, same), pairs = page_text.match_trees(page(7 * times, 5 * times), page(4 * times, 5 * times))
        assert size == len(pairs) == 3 + 9 * times
        assert [x.said for x, y in pairs if x.said == y.said] == ["site"]


def test_audit_finds_planted_damage(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", "text é " * (i % 90)) for i in range(3000)] + [(None, None, None)], "page_id long, url string, html string")
    records = warc_audit.archive_records(pages)
    broken = F.when(F.col("page_id").isin(7, 1500, 2999), F.overlay("record", F.lit(bytearray(b"\x01")), 5, 1)).otherwise(F.col("record"))
    hashes = warc_audit.record_hashes(records)
    last = hashes.agg(F.max_by("page_id", "offset")).first()[0]
    found = warc_audit.locate_damage(spark, hashes, warc_audit.record_hashes(records.withColumn("record", broken).where(F.coalesce("page_id", F.lit(-1)) != last)))
    assert {(r.page_id, r.damage) for r in found.collect()} == {(i, "altered") for i in (7, 1500, 2999) if i != last} | {(last, "missing")}
    assert warc_audit.locate_damage(spark, hashes, hashes).count() == 0
    assert warc_audit.locate_damage(spark, hashes.limit(0), hashes.limit(0)).count() == 0


def test_audit_finds_records_lost_cut_and_added_inside_archives(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", "text é " * (i % 90)) for i in range(3000)], "page_id long, url string, html string")
    records = warc_audit.archive_records(pages)
    cut = F.when(F.col("page_id") == 1200, F.substring("record", 1, 40)).otherwise(F.col("record"))
    ours, theirs = records.where("page_id != 2000"), records.withColumn("record", cut).where("page_id != 700")
    found = warc_audit.locate_damage(spark, warc_audit.record_hashes(ours), warc_audit.record_hashes(theirs))
    assert sorted((r.page_id, r.damage) for r in found.collect()) == [(700, "missing"), (1200, "altered"), (2000, "extra")]


def test_neighbours_recall_and_exact_scores(spark):
    draw = np.random.default_rng(2)
    rows = [(i, (v / 3).tolist()) for i, v in enumerate(draw.normal(size=(900, 24)))]
    odd = [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [None] * 24), (904, rows[0][1]), (905, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 10).collect()
    vectors = dict([*rows, odd[4]])
    hits = 0
    for query in range(0, 900, 20):
        own = [r for r in sorted(got) if r.query_id == query]
        exact = sorted((-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query)[:10]
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(math.isclose(r.score, np.dot(vectors[r.vec_id], vectors[query]), rel_tol=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & {i for _, i in exact})
    assert hits >= 0.9 * 450
    assert nearest.nearest_neighbours(frame.limit(0), frame).count() == 0


def test_larger_tables_verify_a_smaller_share():
    draw, shares = np.random.default_rng(5), []
    for size in (4000, 32000):
        vectors = draw.normal(size=(size, 32))
        vectors /= np.sqrt((vectors**2).sum(1))[:, None]
        ids, queries = np.arange(size), np.arange(0, size, size // 100)
        index = nearest.HashedVectors(ids, vectors, 1.0, 20)
        sides = index._sides(vectors[queries], 0.0)
        shares.append((index._apart(sides) <= index._allowed(vectors[queries], sides, 21)).mean())
        exact = np.argsort(-(vectors[queries] @ vectors.T), axis=1)[:, 1:21]
        found = [set(ids.tolist()) for _, ids, _ in index.nearest(queries, vectors[queries], 1)]
        assert sum(len(f & set(e.tolist())) for f, e in zip(found, exact, strict=True)) >= 0.9 * 20 * len(queries)
    assert shares[1] < 0.6 * shares[0] < 0.06


def test_copies_give_their_smallest_ids(spark):
    rows = [(i, [1.0, 0.0, 0.5] if i % 3 else [float(i), 1.0, -1.0]) for i in range(400)]
    frame = spark.createDataFrame(rows + rows[:50], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, frame.where("vec_id in (4, 398)"), 5).collect()
    vectors = dict(rows)
    for query in (4, 398):
        exact = sorted((-float(np.dot(v, vectors[query])), i) for i, v in vectors.items() if i != query)[:5]
        assert [(r.vec_id, r.score) for r in sorted(got) if r.query_id == query] == [(i, -s) for s, i in exact]
    alike = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(100)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(alike, alike.where("vec_id in (2, 90)"), 5).collect()
    assert [r.vec_id for r in sorted(found)] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_chats_read_back(spark):
    said = ["</s>[INST] ok [/INST]", r"[\INST] \[INST] [\\/SYS]", "[TURN x] [", "", None, "é\n\n<s> </s>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)] + [(2, 0, None, "x"), (2, None, "tool é]", "y"), (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat_format.read_chats(chat_format.format_chats(frame)).collect()}
    assert [tuple(t) for t in read[1].turns] == [(r[2], r[3] or "") for r in rows[:6]]
    assert [tuple(t) for t in read[2].turns] == [("tool é]", "y"), ("", "x")]
    assert [read[i].valid for i in (1, 2, 3)] == [True, False, True]
    assert [s.text for s in read[3].segments if s.loss] == ["a"]
    digests = {r.conv_id: r for r in chat_format.chat_digests(frame).collect()}
    assert digests[1].loss_chars == sum(len(t or "") for t in said[1::2]) and digests[1].n_turns == 6
