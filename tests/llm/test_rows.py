"""Pages, personal data, shards, vectors and toxicity on small made-up rows."""

import random

import numpy as np

from covisit.llm import main_text, personal_data, sharding, toxicity

PAGE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header><nav><a>Home</a></nav>"
        "<article class='post'><h1>Head &amp; line</h1><p>One<b> two<br>three<p>Four&nbsp; five</p>"
        "<div class='comments'><p>First!</p></div><div>Read our other fine pages</div></article><footer>(c)</footer>")


def test_main_text_of_a_page():
    assert main_text.main_text(PAGE) == "Head & line\nOne two three\nFour five\nRead our other fine pages"
    assert main_text.main_text(None) == main_text.main_text("") == ""
    assert main_text.main_text("<p>a<" + "<div>" * 5000 + "b") == "a<\nb"


def test_names_around_an_article_do_not_drop_it():
    body = "<h1>Head</h1><p>A fine long text</p><div class='comment-list'><p>First!</p></div>"
    for page in (f"<div class='content no-sidebar'>{body}</div>", f"<div id='search-results'>{body}</div>",
                 f"<article class='post comments-open'>{body}</article>", f"<form><article>{body}</article></form>",
                 f"<div id='search'><main>{body}</main></div><p>(c)</p>", f"<div class='widget'>{body}</div>"):
        assert main_text.main_text(page).startswith("Head\nA fine long text"), page
        assert "First!" not in main_text.main_text(page)
    assert main_text.main_text("<p>Long enough text</p><div class='sidebar-left'><article>Teaser</article></div>") == "Long enough text"


def test_template_subtrees_are_removed_on_their_host_only(spark):
    rows = [(i, f"http://{'a' if i < 6 else 'b'}.example.com/{i}", PAGE.replace("Four", f"Page {i}")) for i in range(7)]
    rows += [(None, None, None), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id BIGINT, url STRING, html STRING, text INT")
    found = main_text.with_main_text(pages).collect()
    assert len(found) == 9
    assert {r.page_id for r in found if r.text.endswith("fine pages")} == {6}
    assert [r.text for r in found if r.page_id is None] == [""]


def test_page_columns_of_any_name_stay(spark):
    pages = spark.createDataFrame([("http://a.example.com/1", PAGE, "x", "y", "z")], ["url", "html", "_host", "_page", "_template"])
    found = main_text.with_main_text(pages).collect()
    assert [tuple(r)[2:5] for r in found] == [("x", "y", "z")] and found[0].text.startswith("Head")


def test_copies_of_an_article_are_no_template(spark):
    body = "<div class='entry-content'><p>The first long paragraph</p><p>And a second long one</p><p>Then a third one</p></div>"
    pages = [f"<article><p>Menu {i}</p>{body}</article>" for i in range(6)] + [f"<p>Ad {i}</p>{body}" for i in range(6)]
    rows = [(i, f"http://{i // 6}.example.com/{i}", page) for i, page in enumerate(pages)]
    found = main_text.with_main_text(spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()
    assert len(found) == 12
    assert all(r.text.endswith("The first long paragraph\nAnd a second long one\nThen a third one") for r in found)


def test_personal_data_spans(spark):
    # All numbers and addresses are made up.
    text = ("é mail a.b@mail.example.org_x@c.de, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111 "
            "not 4111 1111 1111 1112, call +1 (988) 555-2485.")
    rows = [(1, text), (2, None), (3, ""), (4, "1 " * 60_000 + "a" * 60_000), (1, text)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id BIGINT, text STRING, spans INT")
    found = {r.doc_id: [text[s.start:s.stop] for s in r.certain] for r in personal_data.personal_spans(docs).collect()}
    assert found == {1: ["a.b@mail.example.org", "_x@c.de", "10.0.0.255", "4111 1111 1111 1111", "+1 (988) 555-2485"],
                     2: [], 3: [], 4: []}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[1].startswith("é mail [EMAIL][EMAIL], ip [IP] not 10.0.0.256, card [CARD] not")
    assert clean[2] is None and clean[3] == ""


def test_personal_data_without_country_code_or_at_sign(spark):
    # All numbers and addresses are made up.
    certain = [(i, f"Ask +1 ({200 + i}) 555-{1000 + 37 * i} or u{i}.x@mail{i % 9}.example.com from 10.1.{i}.7, "
                   "card 4111 1111 1111 1111.") for i in range(60)]
    hidden = {100: ("Phone (988) 555-2485. 12 people", ["(988) 555-2485"]), 101: ("or 988-555-2485, please", ["988-555-2485"]),
              102: ("Write to jo.doe [at] shop [dot] org. Then wait", ["jo.doe [at] shop [dot] org"]),
              103: ("tel. 030 1234567", ["030 1234567"])}
    other = ["on 2024-05-12 and 12.05.2024", "in 1990-1995", "paid 1.234.567 or 12345678 in all", "not 4111 1111 1111 1112",
             "host 10.0.0.256", "lunch @ noon", "12 @ 3.50 each", "pi is 3.14159265"]
    rows = certain + [(i, t) for i, (t, _) in hidden.items()] + [(200 + i, t) for i, t in enumerate(other)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    texts = dict(rows)
    found = {r.doc_id: [texts[r.doc_id][s.start:s.stop] for s in r.spans]
             for r in personal_data.personal_spans(docs).where("doc_id >= 100").collect()}
    assert found == {i: spans for i, (_, spans) in hidden.items()} | {200 + i: [] for i in range(len(other))}


def test_shards_are_even_and_places_gapless(spark):
    pick = random.Random(1)
    rows = [(i, "x" * pick.randint(0, 300)) for i in range(900)] + [(None, None), (5, "twice"), (5, "twice")]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), 7).collect()
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r.shard, []).append(r)
    held = [sum(r["size"] for r in own) for own in by_shard.values()]
    assert len(placed) == 903 and len(held) == 7 and max(held) - min(held) < 320
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())


def test_rebalancing_moves_few_slots():
    pick = random.Random(3)
    sizes = [pick.randint(0, 1000) for _ in range(2000)]
    first = sharding.assign_slots(sizes, 10)
    more = sharding.rebalance(first, sizes, 11)
    assert set(more) == set(range(11))
    assert sum(a != b for a, b in zip(first, more, strict=True)) < 2 * 2000 / 11
    assert set(sharding.rebalance(more, sizes, 9)) == set(range(9))


def test_personal_data_is_learned_from_all_certain_spans(spark, monkeypatch):
    used = []
    examples = personal_data._examples
    monkeypatch.setattr(personal_data, "_examples", lambda spans: used.append(spans.count()) or examples(spans))
    monkeypatch.setattr(personal_data, "_fit", lambda rows: None)
    # Made-up addresses.
    docs = spark.range(3000).selectExpr("concat('user', id, '@example.org') AS text")
    personal_data.fit_selectors(personal_data.with_spans(docs))
    assert used == [3000]


def test_toxicity_learns_from_labels(spark):
    # Invented words; "grumbo" and its forms mark the texts labelled as toxic.
    pick = random.Random(6)
    word = lambda: "".join(pick.choice("aeioulmnrst") for _ in range(5))
    rows = []
    for i in range(600):
        text = [word() for _ in range(40)]
        if i % 5 == 0:
            text[pick.randrange(40)] = text[pick.randrange(40)] = "grumbo" + pick.choice(["", "la", "ti"])
        rows.append((i, " ".join(text), float(i % 5 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, label DOUBLE")
    model = toxicity.fit_toxicity(labelled.where("doc_id < 450"))
    docs = labelled.union(spark.createDataFrame([(None, None, None), (1000, "", None)], labelled.schema))
    scored = model.with_score(docs).where("doc_id IS NULL OR doc_id >= 450").collect()
    wrong = [r for r in scored if (r.score >= toxicity.DECISION) != (r.label == 1)]
    assert len(scored) == 152 and len(wrong) <= 2
    plain = toxicity.fit_toxicity(labelled.where("label = 0")).with_score(docs)
    assert {r.score for r in plain.select("score").collect()} == {0.0}
    assert toxicity.fit_toxicity(labelled.limit(0)).with_score(docs.limit(0)).count() == 0
