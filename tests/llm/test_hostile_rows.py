"""Repeated ids and rows, unmarked pages, and texts made to take long."""

import time

import pytest

from meterwise.llm import neighbours, secrets, simhash, web_text

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_near_duplicates_are_dropped_by_row_not_by_id(spark):
    same, other = "one text that two rows share word for word", "quite another text that only the second id has besides"
    rows = [(1, same), (2, same), (2, other), (2, other), (3, None), (4, ""), (None, same)]
    docs = spark.createDataFrame([(i, text, "en", "web", 0) for i, text in rows], DOCS)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept.collect())) == [(0, same), (1, same), (2, other), (3, "")]


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0, i / 10]) for i in range(20)]
    vectors = spark.createDataFrame(rows + rows[1:2] * 7, "vec_id bigint, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, queries_every=100).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("scan", "text"),
    [
        (secrets.scan, "eyJ" * 330_000),
        (secrets.scan, "-----BEGIN PRIVATE KEY-----" + "=" * 1_000_000 + "a-----END PRIVATE KEY-----"),
        (web_text.main_text, "<i>a</p>" * 125_000),
        (web_text.main_text, "<p>x<article>" + "<i>a<div>" * 100_000),
    ],
)
def test_a_megabyte_made_to_take_long_is_read_in_linear_time(scan, text):
    # A quarter of the text takes about a quarter of the time; quadratic code would need a sixteenth.
    def seconds(text):
        start = time.perf_counter()
        scan(text)
        return time.perf_counter() - start

    assert seconds(text) < 10 * seconds(text[: len(text) // 4]) + 0.5


def test_unmarked_pages_keep_their_text_in_any_language():
    # Made-up sentences.
    italian = "Il cane corre nel parco mentre i bambini giocano con la palla vicino alla vecchia fontana di pietra."
    chinese = "今天的天气非常好我们一起去公园散步看到了许多美丽的花朵和快乐的孩子们在草地上玩耍大家都很开心"
    for text in (italian, chinese):
        assert web_text.main_text(f"<nav>Menu</nav><div><p>{text}</p><p>{text}</p></div><footer>2024</footer>") == f"{text}\n{text}"


def test_a_teaser_article_does_not_hide_the_main_text():
    prose = "The boat was in the harbour for a week and the crew had to wait for the storm to pass. " * 3
    page = f"<div><p>{prose}</p></div><article><a href='x'>Read the next story</a></article>"
    assert web_text.main_text(page) == prose.strip()
