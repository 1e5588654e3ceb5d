"""Page texts without telling elements, and of very deep pages."""

from __future__ import annotations

import os
import re
import time

from merchlens.llm.main_text import main_text


def test_articles_are_found_by_density_alone(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("html").collect()
    for html in (r.html or "" for r in pages):
        assert main_text(re.sub(r"(</?)(?:article|main)\b", r"\1div", html)) == main_text(html)


def test_deep_pages_take_seconds():
    n, start = 100_000, time.monotonic()
    inner = "<p>Text of a page with a very deep tree.</p>"
    assert main_text("<p>" + "<div>" * n + inner + "</div>" * n).endswith("very deep tree.")
    assert "deep" in main_text("<p><button></button>" + "<div>" * n + "</b>" * n + inner)
    assert time.monotonic() - start < 60
