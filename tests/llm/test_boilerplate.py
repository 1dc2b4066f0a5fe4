"""Tests for per-host boilerplate line removal against hand-computed results."""

from __future__ import annotations

from nearsky.llm.boilerplate import extract_host, remove_boilerplate
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, values

SCHEMA = "doc_id bigint, source string, text string"


def test_removes_line_only_on_hosts_where_it_exceeds_ratio(spark):
    pages = [
        ("small", "Menu\nhalf\n\nfirst\n Menu\r", "half\n\nfirst", 2),
        ("small", "half\n\nMenu\n", "half\n\n", 1),
        ("small", "Menu", "", 1),
        ("small", "\nsolo\nsolo\nsolo\nmenu", "\nsolo\nsolo\nsolo\nmenu", 0),
        *[("large", "Menu", "Menu", 0)] * 3,
        *[("large", None, None, 0)] * 3,
        *[(None, "Footer\n", "", 1)] * 2,
        ("lone", "only page", "only page", 0),
    ]
    docs = make_dataframe(
        spark, SCHEMA, [(doc_id, *page[:2]) for doc_id, page in enumerate(pages)]
    )
    cleaned_df = remove_boilerplate(docs, ratio=0.5, min_pages=2)
    assert values(cleaned_df, "doc_id", "text", "lines_removed") == [
        (n, *page[2:]) for n, page in enumerate(pages)
    ]


def test_long_duplicate_and_null_id_rows_preserve_text_and_columns(spark):
    body = "\n".join(f"line {i}" for i in range(50_000))
    rows = [
        (1, "http://Example.com/a", f"{body}\nMenu"),
        (1, "https://example.com:8/b", "Menu\nother"),
    ]
    rows += [(None, "http://example.com", "own\nMenu")] * 2 + [(2, "not a url", "Menu")]
    docs = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows),
        "host",
        "page",
        "row",
        "cuts",
        "lines",
        "a.b",
        "lines_removed",
    )
    cleaned_df = remove_boilerplate(docs, host=extract_host("source"))
    assert cleaned_df.columns == docs.columns
    assert values(cleaned_df, "doc_id", "text", "cuts", "lines_removed") == [
        *[(None, "own", "clash", 1)] * 2,
        (1, body, "clash", 1),
        (1, "other", "clash", 1),
        (2, "Menu", "clash", 0),
    ]
