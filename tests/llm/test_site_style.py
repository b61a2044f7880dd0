import html
import re

from pyspark.sql.functions import col, lit, udf

from barlake.llm import queries
from barlake.llm.html_tree import parse_html
from barlake.llm.site_style import extract_main_text
from tests.llm.corpus import (
    documents,
    generate_words,
    collect_sorted_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic sites. Only the first has semantic tags or classes that identify the page sections.
MENU_TEMPLATE = '<a href="/">Home</a> <a href="/{n}">Story {n}</a>'
SITE_TEMPLATES = {
    "marked": f'<header><h1>The Site</h1><nav>{MENU_TEMPLATE}</nav></header><form><div class="has-sidebar"><main><article>'
    '<header><h1>{title}</h1></header><p>{one}</p><div class="ad-slot">{advert}</div><p>{two}</p>'
    '<section id="comments"><article><p>{comment}</p></article></section></article></main>'
    "<aside>{advert}</aside></div></form>",
    "bare": f"<div>{MENU_TEMPLATE}</div><div>{{advert}}</div><div><h1>{{title}}</h1><p>{{one}}</p><div>Tell your friends</div>"
    "<p>{two}</p></div><div><div><p>{comment}</p></div></div><div><p>{legal}</p></div>",
    "split": '<div class="k"><p>{legal}</p></div><div class="q"><div class="t"><h1>{title}</h1></div><div class="b">'
    '<div class="s"><p>{one}</p></div><div class="s"><p>{two}</p></div></div>'
    '<div class="z"><p>{advert}</p></div></div>',
    "columns": '<div class="c1"><p>{advert}</p></div><div class="f3ad9c">'
    '<div class="col-8"><h2>{title}</h2><p>{one}</p>'
    '<blockquote>{two}</blockquote></div><div class="col-4"><p>{advert}</p></div></div>',
    "inline": '<div class="x"><h1>{title}</h1><p>{one}</p><ul><li>{two}</li></ul><div class="y"><h3>{n} opinions</h3>'
    '<div id="r-{n}"><b>{advert}</b><p>{comment}</p></div></div><p class="newsletterBox">{advert}</p></div>',
    "shifting": "{notice}<div><p>{title}</p><p>{one}</p><p>{two}</p></div><div><p>All rights reserved</p></div>",
    "table": f"<table><tr><td>{{legal}}<tr><td>{MENU_TEMPLATE}<td>"
    "<h2>{title}</h2>{one}<br>{two}<tr><td>{advert}</table>",
}


def test_page_main_texts_returns_article_text(spark, data_dir):
    expected = []
    for page_id, url, markup in collect_sorted_rows(
        queries.load(spark, data_dir, "pages")
    ):
        article = re.search(r"(?s)<article>(.*)</article>", markup)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_main_texts(spark, data_dir)) == expected


def test_removes_boilerplate_ads_and_comments_with_or_without_semantic_markup(
    spark, without_broadcasts
):
    rows, expected = [], {}
    for host, template in SITE_TEMPLATES.items():
        for _ in range(8):
            n = len(rows)
            word_counts = {"title": 5, "one": 40, "two": 30, "advert": 8, "comment": 90}
            parts = {
                name: " ".join(generate_words(100 * n + count, count))
                for name, count in word_counts.items()
            }
            parts |= {
                "n": n,
                "legal": " ".join(generate_words(1, 600)),
                "notice": "<div><p>We moved.</p></div>" * (n % 2),
            }
            rows.append((n, f"https://{host}.example/{n}", template.format(**parts)))
            expected[n] = "{title} {one} {two}".format(**parts)
    assert (
        dict(
            collect_sorted_rows(
                extract_main_text(documents(spark, rows, PAGES_SCHEMA)),
                "page_id",
                "text",
            )
        )
        == expected
    )


def test_boilerplate_is_detected_per_host(spark):
    markup = (
        "<div><p>Story number {}, at some length.</p><div>Printed on paper</div></div>"
    )
    rows = [
        (n, f"http://{'Big' if n % 2 else 'user@big'}.example:80/{n}", markup.format(n))
        for n in range(4)
    ]
    rows.append((9, "http://small.example/", markup.format(9)))
    texts = dict(
        collect_sorted_rows(
            extract_main_text(documents(spark, rows, PAGES_SCHEMA)), "page_id", "text"
        )
    )
    assert texts[0] == "Story number 0, at some length."
    assert texts[9] == "Story number 9, at some length. Printed on paper"


def test_pages_are_scanned_only_twice_without_broadcast_joins(
    spark, without_broadcasts
):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def fetch_html(page_id):
        read_count.add(1)
        return f"<nav>Home</nav><article>Story number {page_id} in full.</article>"

    pages_df = spark.range(60).select(
        col("id").alias("page_id"), lit("a.example").alias("url")
    )
    texts = dict(
        collect_sorted_rows(
            extract_main_text(pages_df.withColumn("html", fetch_html("page_id"))),
            "page_id",
            "text",
        )
    )
    assert texts == {n: f"Story number {n} in full." for n in range(60)}
    assert read_count.value == 2 * 60


def test_parse_html_matches_browser_behavior():
    markup = (
        "<!DOCTYPE html><title>no</title><SCRIPT>a = '</p><p>no'</SCRIPT><!-- <p>no --><P title='a > b'>un<b>bro</b>ken"
        "&nbsp;&amp;\n &#233;&lt;i&gt; 1 < 2<br>next<svg/><ul><li>one<li>two</ul></div><p>cut <a href='x"
    )
    assert [text for _, text, _ in parse_html(markup).blocks] == [
        "unbroken & é<i> 1 < 2",
        "next",
        "one",
        "two",
        "cut",
    ]


def test_parse_html_handles_character_references_of_any_length():
    markup = f"<p>&#{'9' * 5000}; &#{'0' * 5000}233; &#{'0' * 5000}; &#128512;"
    assert [text for _, text, _ in parse_html(markup).blocks] == ["\ufffd é \ufffd 😀"]


def test_extract_main_text_handles_edge_cases(spark):
    long_page_words = generate_words(0, 100_000)
    cases = [
        (1, "http://a.example/", None, ""),
        (2, "http://a.example/", "", ""),
        (3, None, "just text", "just text"),
        (4, "not a url", "<nav>Home</nav><article></article><footer>Bye</footer>", ""),
        (5, "http://b.example/", "<div>" * 5000 + "deep", "deep"),
        (
            6,
            "http://c.example/",
            "".join(f"<p>{word}" for word in long_page_words),
            " ".join(long_page_words),
        ),
        (
            None,
            "http://d.example/",
            "<p>Shown <span hidden>hidden</span> text",
            "Shown text",
        ),
        *[
            (
                7,
                "e.example",
                "<nav>Home</nav><article><h1>Same</h1><p>every time</article>",
                "Same every time",
            )
        ]
        * 9,
    ]
    pages_df = with_clashing_columns(
        documents(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == sorted(
        ((*case[:2], case[3]) for case in cases), key=repr
    )


def test_extract_main_text_handles_empty_input(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0
