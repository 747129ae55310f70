"""Page extraction, quality, rules and languages on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from clickpulse.llm.anomaly_forest import IsolationForest, _good_by_leaf, document_rules, fit_forest, rule_counts
from clickpulse.llm.html_wrappers import _same, extract_articles, page_tree, page_wrapper
from clickpulse.llm.language_id import ByteNetwork, document_languages, training_texts
from clickpulse.llm.rule_ensemble import RuleEnsemble, document_quality, drop_low_quality, fit_quality

HEAD = "<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body>"


def pages():
    news = [HEAD + f"""<header><a href='/'>Home</a></header><div class="sidebar"><p>Latest posts {i}</p></div>
        <main><div class="cookie-notice">We use cookies</div><article><h1>Title&nbsp;{i} &amp; more</h1>
        <p>First <b>bold</b><br>line &lt;{i}&gt;<p>Second{'<ul><li>a<li>b</ul>' if i % 2 else ''}
        <form><input><label>Mail</label></form></article><section id="comments"><article class="comment"><p>Nice {i}</p></article>
        </section></main><footer>&copy; site</footer></body></html>""" for i in range(8)]
    want = [f"Title {i} & more\nFirst bold line <{i}>\nSecond" + ("\na\nb" if i % 2 else "") for i in range(8)]
    plain = [HEAD + f"""<div id="menu"><a>One</a><a>Two</a></div><div id="page-{i}"><div class="text"><h2>Story {i}</h2>
        <p>{'word ' * (20 + i)}</p><p>{'other ' * 9}</p></div><div>Printed on recycled paper</div></div></body>""" for i in range(8)]
    want += [f"Story {i}\n{('word ' * (20 + i)).strip()}\n{('other ' * 9).strip()}" for i in range(8)]
    return ([(i, f"https://news.example.com/{i}", p) for i, p in enumerate(news)]
            + [(i + 8, f"http://Plain.example.org:80/{i}?q", p) for i, p in enumerate(plain)], want)


def test_articles_without_what_surrounds_them(spark):
    rows, want = pages()
    rows += [(90, None, None), (91, "https://news.example.com/x", None), (92, "not an address", "just <i>text</i> 1 < 2"), (93, None, ""),
             (94, "https://news.example.com/y", "<body><nav>x</nav><div><p>unlike the others<p>é</div>")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host_", F.lit(1))
    found = {r.page_id: r.text for r in extract_articles(frame.repartition(5)).collect()}
    assert [found[i] for i in range(16)] == want
    assert [found[i] for i in range(90, 95)] == ["", "", "just text 1 < 2", "", "unlike the others\né"]
    assert extract_articles(frame.limit(0)).count() == 0


def test_lines_that_all_articles_of_a_host_share_stay(spark):
    rows, want = [], {}
    for count in (4, 5, 9):
        for i in range(count):
            steps, site = f"Mix {'flour ' * (9 + i)}well", "<address>Home</address>" if count == 9 else ""
            rows.append((100 * count + i, f"https://r{count}.example.com/{i}", f"""<body><div>{site}<h2>Ingredients</h2>
                <ul><li>{i + 2} eggs</ul><h3>Method</h3><p>{steps}</p>{site}</div></body>"""))
            want[100 * count + i] = f"Ingredients\n{i + 2} eggs\nMethod\n{steps}"
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_articles(frame.repartition(3)).collect()} == want


def texts_of(spark, pages):
    """The article of each page; ``pages`` are (host, html)."""
    rows = [(i, f"https://{host}/{i}", page) for i, (host, page) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in extract_articles(frame.repartition(3)).orderBy("page_id").collect()]


def test_names_made_of_heading_texts_do_not_mark_layout(spark):
    page = """<body><div class="comments-area">Nice</div><article><h1>Law {0}</h1><h2 id="related-work">Related work</h2>
        <h2 id="comments">Comments on the law</h2><p class="ad-hoc">An ad hoc court {0}</p>
        <section class="share-price"><p>It fell</p></section><div class="share-buttons">Share</div></article></body>"""
    assert texts_of(spark, [("law.example", page.format(i)) for i in range(3)]) == [
        f"Law {i}\nRelated work\nComments on the law\nAn ad hoc court {i}\nIt fell" for i in range(3)]


def test_deeply_nested_pages_keep_their_text(spark):
    deep = "<body>" + "<div>" * 10_000 + "<p>far down</p><nav>menu</nav>" + "</div>" * 9_000 + "<p>further up"
    crossed = "<section class='ad'><div>" * 3_000 + "hidden"
    assert texts_of(spark, [("deep.example", deep), ("deep.example", deep), ("ads.example", crossed)]) == [
        "far down\nfurther up", "far down\nfurther up", ""]


def test_layout_lines_go_whatever_the_number_of_pages(spark):
    page = "<body><div><p>{0} {1}</p><address>Printed on recycled paper</address></div></body>"
    hosts = [(n, i) for n in (2, 4, 5) for i in range(n)]
    assert texts_of(spark, [(f"h{n}.example", page.format(f"Story {i}", "word " * 40 + "end")) for n, i in hosts]) == [
        f"Story {i} " + "word " * 40 + "end" for _, i in hosts]


def test_articles_with_classes_of_their_own(spark):
    page = """<body><div class="wrap"><article class="post category-{0}"><p>{0} news and more</p></article>
        <div class="author"><p>{1}</p></div></div></body>"""
    kinds = ["sports", "arts", "science", "travel", "food", "law", "music", "health"]
    assert texts_of(spark, [("blog.example", page.format(k, "By a writer")) for k in kinds]) == [f"{k} news and more" for k in kinds]


def test_generated_class_names_do_not_make_wrappers_grow(spark):
    draw = random.Random(4)

    def page(i):
        names = ["".join(draw.choices("bcdfghjk", k=6)) for _ in range(30)]
        blocks = "".join(f'<div class="css-{name}"><p>part {i}</p></div>' for name in names)
        return ("app.example", f'<body><div class="top-{names[0]}"><nav>menu</nav></div><main>{blocks}</main></body>')

    pages = [page(i) for i in range(40)]
    assert texts_of(spark, pages) == ["\n".join([f"part {i}"] * 30) for i in range(40)]
    names = {"css", "top"}
    sizes = []
    for count in (4, 40):
        wrapper = page_wrapper(page_tree(pages[0][1], names))
        for _, html in pages[1:count]:
            wrapper = _same(wrapper, page_wrapper(page_tree(html, names)))
        sizes.append(len(str(wrapper)))
    assert sizes[1] < sizes[0] + 100


def labelled(spark, path):
    """Texts of two kinds: prose marked good and shouting with symbols marked bad."""
    draw, rows = random.Random(1), []
    words = ["the", "river", "was", "calm", "and", "birds", "sang", "over", "green", "hills", "while", "children", "played"]
    for i in range(600):
        text = " ".join(draw.choices(words, k=draw.randint(60, 120))) + "."
        rows.append((i, text if i % 4 else text.upper().replace(" ", "### "), int(i % 4 > 0)))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(5, None), (None, 1)], "doc_id long, quality int")
    rows = [(i, t) for i, t, _ in rows] + [(900, None), (901, ""), (None, "x " * 50_000), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("words_count", F.lit("mine"))
    docs.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    return docs, labels


def test_quality_score_and_rules(spark, tmp_path):
    docs, labels = labelled(spark, tmp_path)
    found = document_quality(spark, str(tmp_path)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    assert all(r.predicted == int(r.doc_id % 4 > 0) for r in found if r.doc_id is not None and r.doc_id < 900)
    kept = drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and not {0, 4, 8} & {r.doc_id for r in kept.select("doc_id").collect()}
    assert drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    assert drop_low_quality(docs.limit(0), labels).count() == 0
    rules = document_rules(spark, str(tmp_path)).collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in rules if r.doc_id is not None and r.doc_id < 900 and not r.base_failed)
    assert {r.doc_id: (r.n_words, r.kept) for r in rules if r.doc_id in (900, 901)} == {900: (0, False), 901: (0, False)}


def test_the_forest_learns_from_all_labelled_texts(spark):
    # Made-up statistics: every hundredth text is odd, and marked bad.
    rows = [(i, False, [5.0 + i % 7 / 10, 2.0, 0.1, 0.0, 0.0] if i % 100 else [9.0, 0.1, 0.9, 0.9, 0.9]) for i in range(12_000)]
    facts = spark.createDataFrame(rows, "doc_id long, base_failed boolean, features array<double>")
    forest, limit = fit_forest(facts, facts.select("doc_id", (F.col("doc_id") % 100 > 0).cast("int").alias("quality")))
    depth = forest.depth(np.array([r[2] for r in rows]))
    assert all((d >= limit) == (i % 100 > 0) for i, d in enumerate(depth))
    assert isinstance(forest, IsolationForest) and (_good_by_leaf(facts, forest).sum(axis=1) == 12_000).all()


def test_rule_counts_of_odd_texts():
    assert rule_counts(None) == rule_counts("") == (0, 0, 0, 0, 0)
    assert rule_counts("a b c\n \na b c\n\n#é*\n#é*") == (8, 12, 4, 2, 6)
    assert rule_counts("x x x x") == (4, 4, 0, 0, 4)
    assert rule_counts("a\x85b c\x1cd") == (2, 6, 0, 0, 0)
    draw = random.Random(2)
    for _ in range(50):
        words = draw.choices("abc", k=draw.randint(0, 30))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert rule_counts(" ".join(words))[4] == len(again)


def test_network_slopes_equal_differences():
    network = ByteNetwork(["a", "b", "c"], 3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    text, label = np.array([[97, 98, 99], [98, 98, 97]], dtype=np.uint8), np.array([2, 0])
    slopes = network.gradients(text, label)[1]
    for name, weight in network.weights.items():
        at = (98, 4) if name.startswith("in") else (0, 1)
        weight[at] += 1e-5
        up = network.gradients(text, label)[0]
        weight[at] -= 2e-5
        down = network.gradients(text, label)[0]
        weight[at] += 1e-5
        assert abs((up - down) / 2e-5 - slopes[name][at]) < 1e-3


def test_languages_of_held_out_texts(spark, tmp_path):
    draw, rows = random.Random(3), []
    parts = {"en": ["the", "ing", "wh", "th", "er", "ed"], "de": ["sch", "ung", "ei", "ge", "ß", "en"], "fr": ["eau", "que", "é", "le", "oi"]}
    for i in range(900):
        lang = draw.choice(sorted(parts))
        text = " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(40))
        rows.append((i, text, lang if i % 11 else None, lang))
    rows += [(1000, None, "en", "und"), (1001, "12 + 7 !", "en", "und"), (1002, "", None, "und"), (None, "sch" * 9000, None, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, truth string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_languages(spark, str(tmp_path)).collect()
    truth = {r[0]: r[3] for r in rows}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert sum(r.lang_pred == truth[r.doc_id] for r in found if r.held_out) >= 0.97 * sum(r.held_out for r in found)
    assert all(r.lang_pred == "und" for r in found if truth[r.doc_id] == "und")


def test_rows_that_share_a_key_do_not_all_train(spark):
    # Made-up rows: most have no key or the same one.
    rows = [(None if i % 2 else 7, f"text {i}", "en") for i in range(3_000)] + [(i, f"texte {i}", "fr") for i in range(300)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    chosen = training_texts(known, {"en": 3_000, "fr": 300}, 40)
    found = {r.lang: r["count"] for r in chosen.groupBy("lang").count().collect()}
    assert found["fr"] == 40 and found.get("en", 0) <= 40
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    seen = []
    fit = RuleEnsemble.fit
    try:
        RuleEnsemble.fit = lambda table, marks, names: seen.append(len(table)) or fit(table, marks, names)
        fit_quality(known, labels)
    finally:
        RuleEnsemble.fit = fit
    assert 0 < seen[0] <= 20
