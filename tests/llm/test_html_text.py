import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import html_text
from tabwright.llm.corpus import settle
from tabwright.llm.html_blocks import Region, extract_text_blocks
from tabwright.llm.html_text import extract_main_text, count_sharing_pages
from tabwright.llm.queries import main_text
from tests.llm.support import (
    collect_row_counts,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_content_text(page):
    return [
        block.text
        for block in extract_text_blocks(page)
        if block.region != Region.FURNITURE
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=15), min_size=1, max_size=5
    ),
    st.integers(1, 5),
)
def test_count_sharing_pages_matches_brute_force(pages, length):
    page_ngrams = [
        {tuple(page[start : start + length]) for start in range(len(page))}
        for page in pages
    ]
    expected = []
    for page in pages:
        starts = range(len(page) - length + 1)
        counts = [
            sum(tuple(page[start : start + length]) in ngrams for ngrams in page_ngrams)
            for start in starts
        ]
        expected += [
            max(counts[max(pos - length + 1, 0) : pos + 1], default=0)
            for pos in range(len(page))
        ]
    assert (
        count_sharing_pages(
            np.concatenate(pages), np.array(list(map(len, pages))), length
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>un<b>bro</b>ken<br>line<p>1 < 2 &amp;&nbsp;&#233;&lt;i&gt;",
            ["unbroken line", "1 < 2 & é<i>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<header>top</header><nav>menu</nav>text<aside>side</aside><form>ask</form><footer>end",
            ["text"],
        ),
        (
            "<div class='ad-slot'><div>buy</div>now</div><p class=shadow>read<p id=userComments>hi<p>on",
            ["read", "on"],
        ),
        (
            "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul><p>See <a>this</a> first",
            ["See this first"],
        ),
        (
            "<form><h1>Title</h1><p>wrapped whole</p><div hidden>no</div></form>",
            ["Title", "wrapped whole"],
        ),
        (
            "<div class='has-sidebar'><article><header>Title</header>a<svg/>b</article>",
            ["Title", "a", "b"],
        ),
        ("text<script>never closed", ["text"]),
    ],
)
def test_extracts_content_blocks(page, blocks):
    assert extract_content_text(page) == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "</div>", "<a b='", "<", "<!--", "<script ", "<![x", "&", "<a ="]
)
def test_parses_malformed_html_in_linear_time(piece):
    assert extract_content_text("<p>kept</p>" + piece * 50_000)[0] == "kept"


def make_non_semantic_page(host_seed, article):
    """Build a synthetic page whose markup does not distinguish boilerplate from the article."""
    return f"<div>{generate_text(host_seed, 12)}</div><div><p>{article}</p></div><div><p>Print</p><p>{generate_text(host_seed + 1, 20)}</p></div>"


@pytest.mark.parametrize("pages_per_part", [256, 20])
def test_removes_repeated_boilerplate_without_semantic_markup(table, pages_per_part):
    articles = {page_id: generate_text(1000 + page_id, 40) for page_id in range(140)}
    articles.update(dict.fromkeys(range(140, 200), articles[10]))
    articles[0] = generate_text(20, 12)
    hosts = {page_id: 10 if page_id < 4 else 20 for page_id in articles}
    rows = [
        (n, f"http://site{host}.test/{n}", make_non_semantic_page(host, articles[n]))
        for n, host in hosts.items()
    ]
    extracted_df = extract_main_text(
        table(PAGES_SCHEMA, rows), pages_per_part=pages_per_part
    )
    assert collect_row_counts(extracted_df, "page_id", "text") == Counter(
        articles.items()
    )


@pytest.mark.parametrize(
    ("copies", "sizes"),
    [(5000, {}), (0, {"pages_per_part": 1}), (30, {"bytes_per_part": 1000})],
    ids=str,
)
def test_result_is_independent_of_duplicates_and_partition_size(table, copies, sizes):
    # Synthetic pages: unmarked boilerplate, a notice inside articles, versions of one story, and text on too few pages.
    notice = generate_text(1, 10)
    story = generate_text(2, 60)
    articles = [generate_text(100 + n, 40) for n in range(20)]
    cases = [
        ("plain", make_non_semantic_page(10, text), text)
        for text in [*articles, *[generate_text(3, 30)] * copies]
    ]
    cases += [
        ("notice", f"<article><p>{text}<p>{notice}", text)
        for text in [*articles, generate_text(4, 6)]
    ]
    cases += [
        ("versions", f"<article><p>{story}<p>version {n}", f"{story} version {n}")
        for n in range(12)
    ]
    cases += [
        ("pair", f"<p>{text}<p>{notice}", f"{text} {notice}")
        for text in articles[:2] * (1 + copies // 10)
    ]
    rows = [
        (n, f"http://{host}.test/{n}", page) for n, (host, page, _) in enumerate(cases)
    ]
    expected = Counter(enumerate(text for _, _, text in cases))
    assert (
        collect_row_counts(
            extract_main_text(table(PAGES_SCHEMA, rows), **sizes), "page_id", "text"
        )
        == expected
    )


def test_removes_boilerplate_on_ten_percent_of_large_host_but_keeps_versions_and_short_phrases(
    table,
):
    # Synthetic pages. The notice has one word that differs from page to page.
    story = generate_text(3, 60)
    phrase = generate_text(4, 3)
    cases = []
    for tag in ("div", "main"):
        for n in range(1200):
            text, notice = (
                generate_text(100 + n, 40),
                f"{generate_text(1, 10)} {n} {generate_text(2, 10)}",
            )
            if n % 10 == 0:
                blocks, expected_blocks = [text, notice], [text]
            elif n < 14:
                blocks = [story, f"version {n}", notice]
                expected_blocks = [story, f"version {n}"]
            elif n < 20:
                blocks = expected_blocks = [text, phrase]
            else:
                blocks = expected_blocks = [text]
            cases.append(
                (
                    tag,
                    f"<{tag}><p>{'<p>'.join(blocks)}</{tag}>",
                    " ".join(expected_blocks),
                )
            )
    rows = [
        (n, f"http://{host}.test/{n}", page) for n, (host, page, _) in enumerate(cases)
    ]
    expected = Counter(enumerate(text for _, _, text in cases))
    assert (
        collect_row_counts(
            extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
        )
        == expected
    )


def test_removes_directory_boilerplate_from_articles_but_keeps_stock_sentence(table):
    # Synthetic articles. A tenth are under /en/shop, one of those is duplicated elsewhere, and /story holds versions.
    notice = generate_text(1, 12)
    stock_sentence = generate_text(2, 12)
    story = generate_text(3, 60)
    texts = [
        generate_text(100 + n, 40) + f"<p>{stock_sentence}" * (n % 3 == 0)
        for n in range(600)
    ]
    cases = [
        (f"en/shop/{n % 7}", f"{text}<p>{notice}", text)
        for n, text in enumerate(texts[:60])
    ]
    cases += [("en", text, text) for text in texts[60:]]
    cases += [(f"mirror/{n}", cases[1][1], cases[1][1]) for n in range(20)]
    cases += [
        ("story", text, text) for text in (f"{story}<p>version {n}" for n in range(12))
    ]
    rows = [
        (n, f"http://a.test/{directory}/{n}", f"<article><p>{body}")
        for n, (directory, body, _) in enumerate(cases)
    ]
    expected = Counter(enumerate(text.replace("<p>", " ") for _, _, text in cases))
    assert (
        collect_row_counts(
            extract_main_text(table(PAGES_SCHEMA, rows), pages_per_part=50),
            "page_id",
            "text",
        )
        == expected
    )


def test_removes_repeated_notice_but_keeps_shared_article_body(table):
    notice = generate_text(1, 10)
    story = generate_text(2, 60)
    cases = [
        ("large", f"{generate_text(n, 40)}<p>{notice}", generate_text(n, 40))
        for n in range(50, 62)
    ]
    cases += [
        (
            "small",
            f"{generate_text(n, 40)}<p>{notice}",
            f"{generate_text(n, 40)} {notice}",
        )
        for n in range(70, 73)
    ]
    cases += [
        ("versions", f"{story}<p>version {n}", f"{story} version {n}")
        for n in range(12)
    ]
    rows = [
        (n, f"http://{host}.test/", f"<article><p>{body}</article>")
        for n, (host, body, _) in enumerate(cases)
    ]
    expected = Counter(enumerate(text for _, _, text in cases))
    assert (
        collect_row_counts(
            extract_main_text(table(PAGES_SCHEMA, rows)), "page_id", "text"
        )
        == expected
    )


def test_handles_edge_case_rows(table):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "http://a.test", f"<p>{long_text}"),
        *[(3, "no host", "<p>plain")] * 4,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            table(PAGES_SCHEMA, rows), "text", "host", "part", "blocks"
        )
    )
    assert collect_row_counts(extracted_df) == {
        (1, None, ""): 1,
        (2, "", ""): 1,
        (None, rows[2][1], long_text): 1,
        (3, "no host", "plain"): 4,
    }
    assert extract_main_text(table(PAGES_SCHEMA, [])).collect() == []


def test_report_returns_article_text_for_each_page(spark, data_dir):
    expected = Counter()
    for page_id, url, page in read_parquet_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL).group(1)
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id, url, text, len(text)] += 1
    assert collect_row_counts(main_text(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("digits", "decoded"),
    [("9" * 5000, "�"), ("0" * 5000 + "65", "A")],
    ids=["big", "padded"],
)
def test_decodes_very_long_numeric_character_references(digits, decoded):
    # Synthetic, deliberately malformed markup.
    assert [
        block.text
        for block in extract_text_blocks(f"<p>a&#{digits};b &#233;&#128578;</p>")
    ] == [f"a{decoded}b é🙂"]


def test_page_text_is_not_materialized_or_reshuffled(table, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        html_text,
        "settle",
        lambda df: materialized_columns.extend(df.columns) or settle(df),
    )
    articles = {page_id: generate_text(1000 + page_id, 40) for page_id in range(8)}
    rows = [
        (n, f"http://site.test/{n}", make_non_semantic_page(10, text))
        for n, text in articles.items()
    ]
    extracted_df = extract_main_text(table(PAGES_SCHEMA, rows), pages_per_part=3)
    assert materialized_columns and "blocks" not in materialized_columns
    plan = extracted_df.sparkSession._jvm.PythonSQLUtils.explainString(
        extracted_df._jdf.queryExecution(), "formatted"
    )
    shuffles = re.findall(r"\) Exchange\nInput .*blocks#.*\nArguments: (.*)", plan)
    assert shuffles and not any(
        "ENSURE_REQUIREMENTS" in shuffle for shuffle in shuffles
    )
    assert collect_row_counts(extracted_df, "page_id", "text") == Counter(
        articles.items()
    )
