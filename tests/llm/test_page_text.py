import itertools

import numpy as np
import pytest

from tests.conftest import folder
from tidecast.llm import page_blocks, page_text

STORY = "The harbour was quiet that morning, and the boats lay still. Nobody had seen the storm coming, least of all the keeper."
#: Pages made up for these tests, in layouts that the tables do not have, with the texts to be kept and dropped.
PAGES = {
    f'<body><header><a href=/>Daily News</a><p>All the news since 1900</p></header><nav><a>Home</a> <a>World</a></nav><div class="post-content"><h1>Storm &amp; hail</h1><p>{STORY}</p>'
    f'<div class="advert">Buy our new shoes now.</div><p>Short end.</p></div><section id="comments"><div class="comment"><b>Bob</b> I was there. {STORY}</div></section><footer>Copyright</footer>':
        f"Storm & hail {STORY} Short end.",
    f'<div class="cookie-notice">We use cookies to make this site better.<button>OK</button></div><form><label>Your mail</label><input></form><main><h1>Storm</h1>{STORY}<br>\n{STORY}'
    f'<table><tr><td>Boats<td>12</table></main><div class="sidebar"><p>{STORY}</p></div>': f"Storm {STORY} {STORY} Boats 12",
    "<article><h1>Hi</h1><script>var a = '<p>no</p>'</script><style>p{}</style><p>It&#39;s <i>o</i>k\t\n now.": "Hi It's ok now.",
    "<nav><ul><li><a>Home</a></ul></nav>": "", "": "", None: "",
}


@pytest.fixture(scope="module")
def trees(spark):
    return page_text.train(spark.read.parquet(folder("sf0.01/pages.parquet")))


def test_articles_in_other_layouts(spark, trees):
    long = "word, " * 300_000
    pages = [*PAGES.items(), (f"<article><p>{long}</article>", long.strip()), *list(PAGES.items())[:1]]
    rows = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(pages)], "page_id long, html string, text string")
    found = {row.page_id: row.text for row in page_text.extract(rows, trees).collect()}
    assert found == {i: text for i, (_, text) in enumerate(pages)}


def test_articles_of_the_tables(spark, trees):
    pages = spark.read.parquet(folder("sf0.001/pages.parquet"))
    for row in page_text.extract(pages, trees).collect():
        article = page_blocks.PageParser()
        article.read(row.html[row.html.index("<article>") : row.html.index("</article>")])
        assert row.text == " ".join(text for text in article.texts if text)


def test_decoding_matches_trying_all_labels():
    random = np.random.default_rng(3)
    for _ in range(40):
        n = int(random.integers(1, 9))
        parent = np.array([-1, *(int(random.integers(max(0, i - 2), i)) for i in range(1, n))])
        # Blocks come in page order, so the blocks below each one must be neighbours.
        order, stack = [], [0]
        while stack:
            now = stack.pop()
            order.append(now)
            stack += [i for i in range(n) if parent[i] == now]
        place = np.argsort(order)
        parent = np.array([place[parent[i]] if parent[i] >= 0 else -1 for i in order])
        end = np.arange(1, n + 1)
        for i in range(n - 1, 0, -1):
            end[parent[i]] = max(end[parent[i]], end[i])
        chance = random.uniform(0.05, 0.95, n)
        score = lambda labels: sum(np.log(c if own else 1 - c) for c, own in zip(chance, labels, strict=True))
        allowed = [x for x in itertools.product([False, True], repeat=n) if all(p < 0 or x[i] or not x[p] for i, p in enumerate(parent))]
        assert score(page_text.decode(chance, {"parent": parent, "end": end})) == pytest.approx(max(map(score, allowed)))


def test_tables_without_pages_or_text(spark):
    none = spark.createDataFrame([], "page_id long, html string")
    assert page_text.extract(none, page_text.train(none)).collect() == []
    empty = spark.createDataFrame([(1, "<p></p>"), (2, None)], "page_id long, html string")
    assert [row.text for row in page_text.extract(empty, page_text.train(empty)).collect()] == ["", ""]
