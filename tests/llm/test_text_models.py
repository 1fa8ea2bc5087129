"""Models of language, quality, toxicity and page layout, judged on texts that they were not trained on."""

from __future__ import annotations

from pricelens.llm import html_extraction, language_id, quality_classifier, toxicity

DOCS = "doc_id long, text string"
NORTH, SOUTH = "ska fjo gru tsch berg", "la ciao ello ina amo"


def test_language_of_unseen_texts_and_of_mixed_ones(spark, prose):
    known = [(i, prose(i, 40, s), lang) for i in range(60) for s, lang in [((NORTH, SOUTH)[i % 2], ("no", "so")[i % 2])]]
    known += [(90 + i, "слово за слово и дело", "ru") for i in range(5)] + [(99, "text", None)]
    model = language_id.learn_languages(spark.createDataFrame(known, DOCS + ", lang string"))
    mixed = f"{prose(900, 30, NORTH)} {prose(901, 20, SOUTH)}"
    rows = [(1, prose(800, 30, NORTH)), (2, prose(801, 30, SOUTH)), (3, None), (4, "12 %"), (5, mixed), (6, "дело"), (7, ""), (8, "\U0001f600 \U0001f680\U0001f680")]
    found = {r.doc_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS), model).collect()}
    assert [found[i].lang_pred for i in range(1, 9)] == ["no", "so", "und", "und", "no", "ru", "und", "und"]
    assert [s.lang for s in found[5].spans] == ["no", "so"]
    assert found[3].score == 0 and 0.5 < found[5].score < 1
    untaught = language_id.learn_languages(spark.createDataFrame([], DOCS + ", lang string"))
    assert {r.lang_pred for r in language_id.identify_languages(spark.createDataFrame(rows, DOCS), untaught).collect()} == {"und"}


def test_quality_of_unseen_texts(spark, prose):
    text = lambda i: prose(i, 60) if i % 2 else " ".join(["BUY!! NOW"] * (5 + i % 30))
    docs = spark.createDataFrame([(i, text(i)) for i in range(200)] + [(1000, None), (1001, "")], DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(100, 200)) >= 97
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 202


def test_toxicity_of_unseen_texts(spark, prose):
    # "grobnik" and "snarkel" are made-up insults
    text = lambda i: prose(i, 40, "ba lo ri") + (" grobnik" if i % 3 == 0 else "") + (" snarkel" if i % 6 == 0 else "")
    docs = spark.createDataFrame([(i, text(i), "x") for i in range(400)] + [(1000, None, "x"), (1001, "", "x")], DOCS + ", toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_severity(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i].toxic == (i % 3 == 0) for i in range(400))
    assert found[396].severity > found[399].severity > found[398].severity
    left = toxicity.harmless_documents(docs, model)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i in found if not found[i].toxic}
    nothing = toxicity.learn_severity(docs, labels.limit(0))
    assert toxicity.harmless_documents(docs, nothing).count() == 402


PAGE = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header class="masthead"><h1>The Daily</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/x">News</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>A  headline</h1><p>First &amp; <b>foremost</b>,<br>a text.<p>Second&nbsp;one.</p><div class="ad">Buy this now.</div><p>Third one, longer than that.</p>
<section class="comments"><h2>Comments</h2><p>I liked it a lot.</p></section></article>
<aside><h3>Related</h3><p>Something else.</p></aside><form><label>Mail</label></form><footer>&copy; Us"""


def test_main_text_of_pages(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<nav><a href='/'>Home</a></nav>"), (5, "<" * 50)]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, html string"), html_extraction.learn_blocks())
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "A headline First & foremost, a text. Second one. Third one, longer than that."
    assert (texts[2], texts[3], texts[4]) == ("", "", "") and texts[5] is not None


def test_deeply_nested_pages():
    model = html_extraction.learn_blocks()
    name = lambda i: "".join(chr(97 + i // 26 ** k % 26) for k in range(4))
    nested = "".join(f'<div class="{name(i)}"><x-{name(i)}>' for i in range(15_000))
    assert html_extraction.main_texts([f"{nested}{PAGE}"], model) == html_extraction.main_texts([f"<div class='any'>{PAGE}"], model)


def test_word_vectors_come_from_all_documents(spark, prose):
    labelled = [(i, prose(i, 60, NORTH) if i % 2 else "BUY!! NOW " * 9) for i in range(40)]
    other = [(i, prose(i, 60, SOUTH)) for i in range(100, 140)] + [(200, None)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(spark.createDataFrame(labelled + other, DOCS).repartition(3), labels)
    expected = quality_classifier.unit_vectors(quality_classifier.context_vectors(text for _, text in labelled + other))
    assert abs(model.vectors - expected).max() < 1e-5
