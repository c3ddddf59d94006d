"""Test wrapper induction on synthetic sites with known article text."""

import random

import pytest

from tests.llm.support import random_text, table
from tests.support import collect_sorted_rows
from wattledger.llm import dom
from wattledger.llm.html_extraction import extract_main_text
from wattledger.llm.wrappers import Slot, Wrapper, tree_match_score


def extract_texts(*pages: str) -> list[str]:
    trees = [dom.parse_html(page) for page in pages]
    wrapper = Wrapper(trees)
    return [" ".join(wrapper.extract(tree)) for tree in trees]


def generate_unstructured_site(seed: int, num_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, article text) pairs. The boilerplate is longer than the article, and no tag or class marks it."""
    rng = random.Random(seed)
    legal_text = random_text(rng, 400)
    promo_text = random_text(rng, 6)
    ads = [random_text(rng, 12) for _ in range(2)]
    site = []
    for _ in range(num_pages):
        title = random_text(rng, 5)
        paragraphs = [
            random_text(rng, rng.randint(20, 40)) for _ in range(rng.randint(1, 6))
        ]
        menu = "".join(
            f"<li><a href='/'>{random_text(rng, 2)}</a>"
            for _ in range(rng.randint(3, 9))
        )
        article = f"<h1>{title}</h1><div><p>{'<p>'.join(paragraphs)}</p><div>{promo_text}</div></div>"
        banner = f"<table><tr><td>{rng.choice(ads)}</table>" * rng.randint(0, 1)
        footer = f"<div>{rng.choice(ads)}</div><div><p>{legal_text}</div>"
        page = f"<div><ul>{menu}</ul></div>{banner}<div>{article}</div>{footer}"
        site.append((page, " ".join([title, *paragraphs])))
    return site


def test_tree_matching_respects_order_and_ancestry():
    def make_slot(tag: str, *children: Slot) -> Slot:
        return Slot((tag, ""), list(children))

    wrapper = make_slot(
        "body",
        make_slot("div", make_slot("#text")),
        make_slot("section", make_slot("p", make_slot("#text"))),
    )
    assert (
        tree_match_score(
            wrapper, dom.parse_html("<div>a</div><section><p>b<p>c</section>")
        )
        == 6
    )
    assert (
        tree_match_score(wrapper, dom.parse_html("<section><p>b</section><div>a</div>"))
        == 4
    )
    assert (
        tree_match_score(wrapper, dom.parse_html("<center><div>a</div></center>")) == 1
    )


def test_templates_are_learned_per_host_in_cohorts(spark):
    large_host = "https://big.example.invalid"
    small_host = "HTTP://user@Small.example.invalid:81"
    sites = {
        large_host: generate_unstructured_site(0, 300),
        small_host: generate_unstructured_site(1, 6),
    }
    pages = [
        (f"{host}/{n}", *page)
        for host, site in sites.items()
        for n, page in enumerate(site)
    ]
    pages_df = table(
        spark,
        "page_id long, url string, html string",
        [(n, *page[:2]) for n, page in enumerate(pages)],
    )
    expected = [(n, url, text) for n, (url, _, text) in enumerate(pages)]
    assert collect_sorted_rows(extract_main_text(pages_df, cohort_pages=40)) == expected


def test_excludes_unmarked_comments_longer_than_article_in_table_layout():
    rng = random.Random(4)
    articles = [
        [random_text(rng, 5), random_text(rng, 40), random_text(rng, 40)]
        for _ in range(4)
    ]
    layout = "<table><tr><td>{}<td><h1>{}</h1><p>{}<p>{}<tr><td><div>{}</div><div>{}</div></table>"
    pages = [
        layout.format(
            random_text(rng, 9), *blocks, random_text(rng, 60), random_text(rng, 60)
        )
        for blocks in articles
    ]
    assert extract_texts(*pages) == [" ".join(blocks) for blocks in articles]


def test_duplicate_articles_and_shared_lines_are_not_treated_as_boilerplate():
    rng = random.Random(2)
    duplicate_body = random_text(rng, 200)
    shared_line = random_text(rng, 8)
    articles = [[duplicate_body, random_text(rng, 4)] for _ in range(20)] + [
        [duplicate_body]
    ] * 5
    articles += [[shared_line, random_text(rng, 50)] for _ in range(3)]
    pages = [
        f"<nav>{random_text(rng, 3)}</nav><article><p>{'<p>'.join(blocks)}</article>"
        for blocks in articles
    ]
    assert extract_texts(*pages) == [" ".join(blocks) for blocks in articles]
    assert extract_texts(*pages[-3:]) == [" ".join(blocks) for blocks in articles[-3:]]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp; c&amp;amp;<br>d<b>e</b>f\n g",
            "a&b <p> é😀 c&amp; def g",
        ),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>x'</script><!-- <p>y --><P TITLE='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><div id=cookie-bar>ok</div><main><article><header><h1>T</h1></header><p>a"
            "<span class='ad'><span>buy</span> now</span></p><aside>s</aside>"
            "<ul><li>b<li><a href=/x/>c</a></ul><form>f</form>"
            "</article><section class=comments><article>nice</article></section></main><footer>f</footer>",
            "T a b c",
        ),
        (
            "<form><div class='layout has-sidebar'><h1>T</h1><p>a<p hidden>b</div></form>",
            "T a",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><p><b>cut <a href='",
            "a b c cut",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "references",
        "non-text",
        "furniture",
        "wrappers",
        "broken",
        "no-article",
        "deep",
    ],
)
def test_extracts_text_from_single_page(page, text):
    assert extract_texts(page) == [text]


def test_extracts_text_after_malformed_html():
    rng, (page, _) = random.Random(3), generate_unstructured_site(3, 1)[0]
    suffixes = [random_text(rng, 300) for _ in range(200)]

    def corrupt_page(suffix: str) -> str:
        start, end = sorted(rng.sample(range(len(page) // 3), 2))
        return (
            page[:start]
            + rng.choice(["<", "</", "<p", '="', ""])
            + f"{page[end:]}><p>{suffix}"
        )

    assert all(map(str.endswith, extract_texts(*map(corrupt_page, suffixes)), suffixes))


def test_handles_edge_case_rows_and_empty_input(spark):
    large_page_blocks = [random_text(random.Random(n), 30) for n in range(10_000)]
    rows = [
        (None, None, "plain"),
        (1, "", None),
        (2, "::", ""),
        *[(3, "//h/", "<p>same")] * 9,
    ]
    rows += [(4, "//h/", "".join(f"<div>{block}</div>" for block in large_page_blocks))]
    schema = "page_id long, url string, html string"
    assert collect_sorted_rows(
        extract_main_text(table(spark, schema, rows), "\n", cohort_pages=2),
        "page_id",
        "text",
    ) == [
        (None, "plain"),
        (1, ""),
        (2, ""),
        *[(3, "same")] * 9,
        (4, "\n".join(large_page_blocks)),
    ]
    assert extract_main_text(table(spark, schema, [])).isEmpty()
